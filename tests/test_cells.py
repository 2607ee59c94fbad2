from datetime import datetime

import pytest
from pyspark.sql.functions import col

from farefence.functions import cells, features
from farefence.sources.literals import create_literal_df
from tests.comparing import collect_rows

# Each parser and its expected value for each synthetic, mostly malformed input string.
PARSER_CASES = {
    "text": (
        lambda cell: cells.parse_text(cells.trim(cell)),
        {
            None: "",
            "\t N/A\xa0": "",
            "<NA>": "",
            "Na": "Na",
            "\N{EM SPACE}a b\n": "a b",
            "\xc9lan\xe9": "\xc9lan\xe9",
            "~x~": "~x~",
            "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        },
    ),
    "flag": (
        lambda cell: cells.parse_flag(cells.trim(cell)),
        {
            "1": True,
            " tRuE ": True,
            None: False,
            "yes": False,
            "1.0": False,
            "NA": False,
        },
    ),
    "number": (
        cells.parse_number,
        {
            **{"+12": 12.0, ".5": 0.5, "5.": 5.0, "4e1": 40.0, "-1E-2": -0.01},
            **dict.fromkeys(
                [None, "", ".", "1,200", "7d", "1_000", "inf", "NaN", "1e999", "0x1F"]
            ),
            "\N{ARABIC-INDIC DIGIT THREE}": None,
        },
    ),
    "count": (
        cells.parse_count,
        {
            **{
                "7.9": 7,
                "-7.9": -7,
                "+12": 12,
                "030": 30,
                "4e1": 40,
                ".5": 0,
                None: 0,
                "7d": 0,
            },
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": 0,
            "1e19": 0,
        },
    ),
    "day_first": (
        lambda cell: cells.parse_timestamp(cell, day_first=True),
        {
            "04/03/2025": datetime(2025, 3, 4),
            "04-03-2025 23:59:59": datetime(2025, 3, 4, 23, 59, 59),
            "2024-02-29": datetime(2024, 2, 29),
            "01/01/1678": datetime(1678, 1, 1),
            "2261-12-31": datetime(2261, 12, 31),
            **dict.fromkeys(
                ["31/12/1677", "2262-01-01", "29/02/2025", "03/13/2025", "4/3/2025"]
            ),
            **dict.fromkeys(
                ["04/03-2025", "2025-03-04T10:00:00", "2025-03-04 24:00:00", None]
            ),
        },
    ),
    "month_first": (
        lambda cell: cells.parse_timestamp(cell, day_first=False),
        {
            "04/03/2025": datetime(2025, 4, 3),
            "2025-04-03": datetime(2025, 4, 3),
            "13/03/2025": None,
        },
    ),
    "clock": (
        features.parse_time_minutes,
        {
            **{
                "14:30": 870,
                "14:30:00": 870,
                "24:10": 1450,
                "7:5": 425,
                "21\xa0: 15": 1275,
            },
            **{"-1:+5": -55, "10:30:x": 630, "10:305": 905},
            **dict.fromkeys(["", "TBA", "21:", "9:45 PM", "22.30", "1234567:00"]),
        },
    ),
    "lowest_fare": (
        features.lowest_fare,
        {
            **{"850-650-1000": 650.0, "-720": 720.0, " 5 - - 4 ": 4.0},
            **dict.fromkeys(["", "-", "abc-5", "5-1,200", "5-nan"]),
        },
    ),
    "page_size": (
        lambda cell: features.parse_rank_part(cell, 2),
        {"8/124": 124.0, "x/ 3 /9": 3.0, "12/": None, "12": None},
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_parser_returns_expected_values(spark, name):
    parser, expected = PARSER_CASES[name]
    input_df = create_literal_df(spark, zip(expected), "text string")
    parsed_df = input_df.withColumn("value", parser(col("text")))
    assert {row["text"]: row["value"] for row in collect_rows(parsed_df)} == expected
