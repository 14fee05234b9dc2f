"""Risk reports on silver-layer data: rules that flag payments and users, fraud losses, and linked accounts."""
