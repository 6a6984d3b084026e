import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import col, when

from faultwatch.functions import instants, text
from faultwatch.operators.sla import with_service_time, with_sla_status
from faultwatch.schemas import OCCURRENCE, STRING, TIMESTAMP, struct
from tests.support import utc_time, create_df, collect_sorted_rows

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def evaluate(spark, column_fn, values, data_type=STRING) -> dict:
    df = create_df(spark, struct(value=data_type), [(value,) for value in values])
    return dict(collect_sorted_rows(df.withColumn("result", column_fn(col("value")))))


def test_clean_text_collapses_all_unicode_whitespace(spark):
    expected = {
        f"{space}são{space * n}joão{space}": "SÃO JOÃO"
        for space in WHITE_SPACE
        for n in (1, 2)
    }
    expected |= {WHITE_SPACE: None, "": None, None: None}
    expected |= {"a\u0303": "A\u0303", "a\u200bb": "A\u200bB", "a\x1fb": "A\x1fB"}
    assert evaluate(spark, text.clean_text, expected) == expected
    assert (
        evaluate(spark, lambda v: text.clean_text(text.clean_text(v)), expected)
        == expected
    )


def test_only_recognized_flags_parse_as_critical(spark):
    expected = dict.fromkeys([" sim\xa0", "s", "Yes", "true", "1"], True)
    expected |= dict.fromkeys(["NÃO", "SIM?", "X", "1.0", "", None], False)
    assert evaluate(spark, text.says_critical, expected) == expected
    assert evaluate(spark, lambda v: text.says_critical(v, ("X",)), ["x", "SIM"]) == {
        "x": True,
        "SIM": False,
    }


def test_markdown_entities_are_escaped(spark):
    expected = {"a_b*c`d[e]": r"a\_b\*c\`d\[e]"}
    assert evaluate(spark, text.escape_markdown, expected) == expected


def test_precomposed_and_combining_accents_are_removed(spark):
    expected = {"AÇÃO": "ACAO", "AC\u0327A\u0303O": "ACAO", "Ø": "Ø", None: None}
    assert evaluate(spark, text.without_accents, expected) == expected


def test_split_message_matches_reference_implementation(spark):
    def reference_split(message):
        chunks = []
        while len(message) > 5:
            end = message.rfind("\n", 0, 5) + 1 or 5
            chunks.append(message[:end])
            message = message[end:]
        return [*chunks, message]

    choices = random.Random(0).choices
    messages = ["".join(choices("aaab🔺\r\n", k=n % 25)) for n in range(300)]
    actual = evaluate(spark, lambda value: text.split_message(value, 5), messages)
    assert actual == {message: reference_split(message) for message in messages}


def test_dates_and_labels_are_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    timestamps = [utc_time("23:59:59"), before_epoch]
    dates = evaluate(spark, instants.utc_date, timestamps, TIMESTAMP)
    labels = evaluate(spark, instants.format_utc, timestamps, TIMESTAMP)
    assert [dates[ts] for ts in timestamps] == [date(2024, 1, 15), date(1969, 12, 31)]
    assert [labels[ts] for ts in timestamps] == [
        "2024-01-15 23:59 UTC",
        "1969-12-31 23:59 UTC",
    ]


def test_sla_boundaries_with_per_scope_limits(spark):
    rows = [
        (1, None, None, "local", None, utc_time("11:58:59"), None),
        (2, None, None, "local", None, utc_time("09:59:01"), None),
        (3, None, None, "local", None, utc_time("09:59:00"), utc_time("13:00")),
        (4, None, None, "feeder", None, utc_time("10:00"), utc_time("10:31")),
        (5, None, None, "local", None, utc_time("10:00"), utc_time("09:58:30")),
        (6, None, None, "local", None, utc_time("12:00:01"), None),
    ]
    sla_minutes = when(col("scope") == "feeder", 30).otherwise(120)
    status_df = with_sla_status(
        with_service_time(create_df(spark, OCCURRENCE, rows), utc_time("12:00")),
        sla_minutes,
    )
    columns = "occurrence_id", "service_minutes", "deadline", "minutes_left", "breached"
    assert collect_sorted_rows(status_df, *columns) == [
        (1, 1, utc_time("13:58:59"), 119, False),
        (2, 120, utc_time("11:59:01"), 0, False),
        (3, 121, utc_time("11:59:00"), -1, True),
        (4, 31, utc_time("10:30"), -1, True),
        (5, -1, utc_time("12:00"), 121, False),
        (6, None, utc_time("14:00:01"), None, None),
    ]
