"""Tests for column functions against hand-computed results and Python's standard library."""

import csv
import io
import math
import posixpath
import random
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import amounts, csv_text, dates, globs, paths, text
from ledgerloom.functions.stemmer import stem
from ledgerloom.operators.columns import assert_columns, format_cells, rename_columns
from ledgerloom.plans.staging import local_table


@pytest.fixture
def evaluate(spark):
    def run(
        function: Callable[..., Column], values: Sequence, types: str = "string"
    ) -> list:
        schema = ", ".join(
            f"c{n} {data_type}" for n, data_type in enumerate(types.split())
        )
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        input_df = local_table(spark, rows, schema)
        return [
            row[0]
            for row in input_df.select(
                function(*map(F.col, input_df.columns))
            ).collect()
        ]

    return run


def generate_random_texts(
    alphabet: Sequence[str], max_tokens: int, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def test_parse_amount_accepts_only_valid_amounts(evaluate):
    valid_cases = {
        " 1,204.5 ": "1204.50",
        "-0.05": "-0.05",
        "+7": "7",
        "9" * 16: "9" * 16,
    }
    valid_cases["9,999,999,999,999,999.99"] = "9" * 16 + ".99"
    invalid_inputs = [
        "12,50",
        "4.999",
        "1e3",
        ".5",
        "5.",
        "1\n",
        "9" * 17,
        "10,000,000,000,000,000",
        "",
        None,
    ]
    assert evaluate(amounts.parse_amount, list(valid_cases)) == list(
        map(Decimal, valid_cases.values())
    )
    assert evaluate(amounts.parse_amount, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_amounts_are_truncated_toward_zero(evaluate):
    cases = {2.7: 2, -4.75: -4, 4.999: 4, -0.99: 0, -(2.0**63): -(2**63), 2.0**63: None}
    cases |= {math.nan: None, math.inf: None, -math.inf: None, None: None}
    assert evaluate(amounts.truncate_amount, list(cases), "double") == list(
        cases.values()
    )
    numbers = evaluate(amounts.parse_number, ["12.7", " 1e3 ", "1,200.005", "12,50"])
    assert numbers == [12.7, 1000, 1200.005, None]


def test_number_formatting_matches_python(evaluate):
    scores = [
        shared / union * 100 for union in (8, 800, 4000, 20000) for shared in range(300)
    ]
    assert evaluate(amounts.format_fixed, scores, "double") == [
        f"{score:.2f}" for score in scores
    ]
    decimals = list(map(Decimal, ["1234.50", "-350.25", "0.00", "9999999999999999.99"]))
    assert evaluate(amounts.format_currency, decimals, "decimal(18,2)") == [
        f"${x:,}" for x in decimals
    ]


def test_parse_date_uses_per_row_format(evaluate):
    cases = {
        (" 1/5/2023 ", "%m/%d/%Y"): date(2023, 1, 5),
        ("1/5/23", "%m/%d/%Y"): None,
        ("1/5/69", "%m/%d/%y"): date(1969, 1, 5),
        ("1/5/68", "%m/%d/%y"): date(2068, 1, 5),
        ("20240229", "%Y%m%d"): date(2024, 2, 29),
        ("2024229", "%Y%m%d"): None,
        ("20230229", "%Y%m%d"): None,
        ("00000101", "%Y%m%d"): None,
        ("5-mAR-1500", "%d-%b-%Y"): date(1500, 3, 5),
        ("5-anf-2024", "%d-%b-%Y"): None,
        ("5x3x2024", "%d.%m.%Y"): None,
        ("2024年3月5日", "%Y年%m月%d日"): date(2024, 3, 5),
        ("5\\E3$2024", "%d\\E%m$%Y"): date(2024, 3, 5),
        ("2024-03-05", "%d/%m/%Y"): None,
    }
    assert evaluate(dates.parse_date, list(cases), "string string") == list(
        cases.values()
    )


def test_csv_records_round_trip(evaluate):
    values = (
        generate_random_texts(['"', ",", "\n", "\r", "\\", " ", "a", "é"], 5, 900)
        + ['",' * 20_000] * 3
    )
    records = [values[start : start + 3] for start in range(0, len(values), 3)]
    lines = evaluate(csv_text.format_csv_record, records, "array<string>")
    assert [
        next(csv.reader(io.StringIO(line, newline=""))) for line in lines
    ] == records
    fields = evaluate(
        lambda line: F.transform(csv_text.split_raw_fields(line), csv_text.unquote),
        lines,
    )
    assert fields == records


def test_malformed_csv_records_parse_to_null(evaluate):
    malformed = ['a"b', '"a"b', ' "a"', '"a', '"a""', "a\n", "a\rb", '"a","b" ']
    assert evaluate(csv_text.split_raw_fields, malformed) == [None] * len(malformed)


def test_resolve_path_follows_posix_semantics(evaluate):
    input_paths = generate_random_texts(["/", ".", "..", "a", "b c"], 7, 500)
    expected = [
        "/" + posixpath.normpath(posixpath.join("/x/y", p)).lstrip("/")
        for p in input_paths
    ]
    assert (
        evaluate(lambda path: paths.resolve_path(path, "/x/y"), input_paths) == expected
    )


def test_glob_matching_with_affix_hash_follows_shell_semantics(evaluate):
    def reference_matches(path: str, pattern: str) -> bool:
        path_parts = path.split("/")
        pattern_parts = pattern.split("/")
        return len(path_parts) == len(pattern_parts) and all(
            fnmatchcase(path_part, pattern_part)
            and (pattern_part.startswith(".") or not path_part.startswith("."))
            for path_part, pattern_part in zip(path_parts, pattern_parts)
        )

    def spark_matches(path: Column, pattern: Column) -> Column:
        affix_lengths = globs.literal_affix_lengths(pattern)
        affix_hashes = [
            globs.literal_affix_hash(F.split(column, "/"), affix_lengths)
            for column in (path, pattern)
        ]
        return F.regexp_like(path, globs.glob_regex(pattern)) & (
            affix_hashes[0] == affix_hashes[1]
        )

    tokens = [
        *"**??[]!-./ab\\&^",
        "[a-b]",
        "[!a]",
        "[]a]",
        "[b-a]",
        "[.-a]",
        "[a&&b]",
        "\U0001f600",
    ]
    patterns = generate_random_texts(tokens, 4, 400)
    input_paths = generate_random_texts("aaab./]-\\&\U0001f600", 3, 60)
    cases = [(path, pattern) for path in input_paths for pattern in patterns]
    cases.append(("a" * 300, "*a" * 20 + "*b*"))
    expected = [reference_matches(*case) for case in cases]
    assert sum(expected) > 500
    assert evaluate(spark_matches, cases, "string string") == expected


def test_stems_of_known_words():
    pairs = """
        caresses:caress ponies:poni cats:cat feed:feed agreed:agre motoring:motor sing:sing
        hopping:hop falling:fall filing:file sized:size happy:happi relational:relat
        conditional:condit rational:ration generalizations:gener electrical:electr adoption:adopt
        replacement:replac controlling:control rate:rate cease:ceas ties:tie died:die spied:spi
        dying:die skies:sky news:news innings:inning pay:pay by:by fly:fli using:use geology:geolog
        hopefully:hope possibly:possibl nationally:nation additionally:addit cafés:café 1990s:1990
    """
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stem(word) for word in expected} == expected


def test_descriptions_are_normalized(evaluate):
    cases = {
        "The Velmo Bakeries #12": "velmo bakeri 12",
        "Café_1 McDonald's #42 x²": "café_1 mcdonald 42 x²",
        "fee  FEE": "fee fee",
        "of the": "",
        "": "",
        None: None,
    }
    assert evaluate(text.normalize_description, list(cases)) == list(cases.values())
    with_custom_stop_words = evaluate(
        lambda c: text.normalize_description(c, {"12", "shop"}), ["The Shop #12 13"]
    )
    assert with_custom_stop_words == ["the 13"]


def test_normalize_description_matches_stepwise_pipeline(evaluate):
    def normalize_stepwise(description: Column) -> Column:
        return F.array_join(
            text.stem_tokens(text.remove_stop_words(text.tokenize(description))), " "
        )

    texts = generate_random_texts(
        [*"  _#'.\n\u00a0\u0301İΣΑß²٣7", "THE", "Parking", "ties", "s"], 8, 2000
    )
    assert evaluate(text.normalize_description, texts) == evaluate(
        normalize_stepwise, texts
    )


def test_extract_payee_drops_tokens_with_ascii_digits(evaluate):
    cases = {"12 velmo a1b bakeri 7": "velmo bakeri", "12 7": "", "x² ٣": "x² ٣"}
    assert evaluate(text.extract_payee, list(cases)) == list(cases.values())


def test_columns_are_renamed_in_order_and_validated(spark):
    df = local_table(spark, [(1, 2, 3)], "`a.b` int, b int, c int")
    renamed_df = rename_columns(df, {"a.b": "b", "absent": "c", "b": "d"})
    assert renamed_df.first().asDict() == {"d": 1, "c": 3}
    with pytest.raises(ValueError, match="expected the columns"):
        assert_columns(renamed_df, ["c", "d"])


def test_cells_are_formatted_by_type(spark):
    values = [("x", 1234.5, date(2023, 1, 5), 7), (None, None, None, None)]
    formatted_df = format_cells(
        local_table(spark, values, "s string, n double, d date, i int")
    )
    assert list(map(tuple, formatted_df.collect())) == [
        ("x", "$1,234.50", "2023-01-05", ""),
        ("",) * 4,
    ]
