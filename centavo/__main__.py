import sys

from centavo.cli import main

sys.exit(main())
