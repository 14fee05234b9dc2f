"""Row-level tests for cleaning rules and gold metrics. Phone numbers and names are synthetic."""

import re
import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from centavo.functions.states import with_state_codes
from centavo.functions.text import normalize_letters, upper_strings
from centavo.plans import gold, silver
from tests.support import create_df

AS_OF = date(2025, 8, 24)


def assert_cleans(spark, raw_column, cases, clean_column=None):
    raw_df = create_df(
        spark,
        "raw_users",
        [
            {"id_usuario": user_id, raw_column: value}
            for user_id, value in enumerate(cases)
        ],
    )
    cleaned_rows = silver.clean_users(raw_df, AS_OF).orderBy("user_id").collect()
    assert (
        dict(
            zip(
                cases,
                (
                    row[clean_column or silver.USER_COLUMN_RENAMES[raw_column]]
                    for row in cleaned_rows
                ),
            )
        )
        == cases
    )


def test_phone_normalization_applies_first_matching_rule(spark):
    cases = {
        "+55 (11) 98765-4321": "5511987654321",
        "+550 11 98765-4321": "5511987654321",
        "550": "55",
        "5501198765432199": "551198765432199",
        "011 8765-4321": "551187654321",
        "0987654321": "55987654321",
        "011987654321": "011987654321",
        "(11) 98765-4321": "5511987654321",
        "55987654321": "5555987654321",
        "98765-4321": "987654321",
        "１１ 98765-4321": "987654321",
        "": "",
        "abc": "",
        None: None,
    }
    assert_cleans(spark, "telefone", cases)


def test_gender_mapping_recognizes_only_abbreviations(spark):
    abbreviations = {
        "f": "FEMININO",
        "FEM": "FEMININO",
        "m": "MASCULINO",
        "masc": "MASCULINO",
    }
    assert_cleans(
        spark,
        "genero",
        abbreviations
        | dict.fromkeys(["FEMININO", "Masculino", "F ", "", None], "OUTRO"),
    )


def test_marital_status_strips_only_lowercase_suffix(spark):
    cases = {
        "solteiro/a": "SOLTEIRO",
        "SOLTEIRO/A": "SOLTEIRO/A",
        "viúvo/a/a": "VIÚVO",
        None: None,
    }
    assert_cleans(spark, "estado_civil", cases)


def test_age_brackets_use_years_of_365_and_a_quarter_days(spark):
    cases = {
        "2007-08-24": "18-25",
        "2007-08-25": "MENOR_18",
        "2000-08-24": "18-25",
        "2000-08-23": "26-35",
        "1985-01-01": "36-45",
        "1965-08-24": "46-60",
        "1965-08-23": "60+",
        "2030-01-01": "MENOR_18",
        None: "60+",
    }
    assert_cleans(spark, "data_nascimento", cases, "faixa_etaria")


def test_only_exact_state_names_map_to_codes(spark):
    mapped = {"SÃO PAULO": "SP", "PARÁ": "PA", "PARANÁ": "PR"}
    unmapped = {
        "São Paulo": "SÃO PAULO",
        "SAO PAULO": "SAO PAULO",
        "sp": "SP",
        " PARÁ": " PARÁ",
        None: None,
    }
    assert_cleans(spark, "estado", mapped | unmapped)


def test_state_codes_apply_to_any_column(spark):
    df = spark.createDataFrame([("BAHIA", "BAHIA")], ["home state", "state"])
    assert with_state_codes(df, "home state").first() == ("BA", "BAHIA")


def test_string_columns_are_uppercased_regardless_of_column_name(spark):
    df = spark.createDataFrame([(" straße ", "ação", 1)], ["a.b", "c `d`", "n"])
    upper_df = upper_strings(df)
    assert upper_df.columns == df.columns
    assert (
        upper_df.first() == upper_strings(upper_df).first() == (" STRASSE ", "AÇÃO", 1)
    )


def test_extra_columns_pass_through_silver(spark):
    raw_df = create_df(spark, "raw_users", [{}]).withColumn("canal", F.lit("loja"))
    assert silver.clean_users(raw_df, AS_OF).first().canal == "LOJA"


def test_normalize_letters_matches_unicode_decomposition_for_every_character(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    table = (
        spark.createDataFrame(pa.table({"text": characters}))
        .select("text", normalize_letters("text"))
        .toArrow()
    )
    for character, normalized in zip(*table.to_pydict().values()):
        assert normalized == re.sub(
            "[^A-Z]", "", unicodedata.normalize("NFD", character).upper()
        ), hex(ord(character))


def test_fact_margins(spark):
    cases = [
        (("0.00", "1.01", "2.35"), ("-1.34", "2.3267", None)),
        (("2.00", "3.00", "1.00"), ("2.00", "0.3333", "0.5000")),
        (("200.00", "0.32", "0.01"), ("0.31", "0.0313", "0.0001")),
        (("200.00", "0.32", "-0.01"), ("0.33", "-0.0313", "-0.0001")),
        (("-5.00", "0.00", "1.00"), ("-1.00", None, None)),
        (("5.00", "1.00", None), (None, None, None)),
        (("0.01", "-1.00", "9999999999999999.99"), (None, None, None)),
    ]
    rows = [
        dict(zip(("product_amount", "transaction_fee", "cashback"), inputs))
        for inputs, _ in cases
    ]
    fact_df = gold.fact_transactions(create_df(spark, "raw_transactions", rows))
    assert [row[-3:] for row in fact_df.collect()] == [
        tuple(x and Decimal(x) for x in expected) for _, expected in cases
    ]


def test_metrics_are_zero_for_null_amounts_but_null_without_transactions(spark):
    users_df = silver.clean_users(
        create_df(
            spark, "raw_users", [{"id_usuario": user_id} for user_id in (1, 2, 3, None)]
        ),
        AS_OF,
    )
    payments = [
        {"user_id": 1, "product_amount": "10.50"},
        {"user_id": 1, "product_amount": "2.25"},
        {"user_id": 2},
        {},
    ]
    dim_users_df = gold.dim_users(
        users_df, gold.user_metrics(create_df(spark, "raw_transactions", payments))
    )
    metrics_df = dim_users_df.select(
        "user_id",
        "tpv_lifetime",
        "total_cashback",
        "total_transactions",
        "ticket_medio",
    )
    assert {row[0]: row[1:] for row in metrics_df.collect()} == {
        1: (Decimal("12.75"), 0, 2, 6.375),
        2: (0, 0, 1, 0.0),
        3: (None, None, None, None),
        None: (None, None, None, None),
    }
