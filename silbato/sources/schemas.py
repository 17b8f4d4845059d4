"""Declared schemas of the tables the pipeline reads and writes.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets Spark prune columns at the Parquet scan.
"""

from pyspark.sql import types as T

_S, _I, _L, _TS, _D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# A fetched match response, before landing.
FETCH_SCHEMA = _schema(
    ("source", _S), ("natural_key", _S), ("source_url", _S), ("fetched_at", _TS),
    ("http_status", _I), ("raw_html", _S), ("error", _S),
)

# One landing of a match page in the raw log: the response plus the extracted JSON.
RAW_SCHEMA = _schema(
    ("source", _S), ("natural_key", _S), ("source_url", _S), ("fetched_at", _TS),
    ("http_status", _I), ("raw_html", _S), ("payload_json", _S), ("extraction_method", _S),
    ("error", _S),
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# A stored matchweek results page.
RESULTS_PAGE_SCHEMA = _schema(
    ("source", _S), ("source_url", _S), ("fetched_at", _TS), ("http_status", _I), ("raw_html", _S),
)

# A hand-kept match list entry.
MANIFEST_SCHEMA = _schema(("manifest_name", _S), ("entry_no", _I), ("slug", _S), ("url", _S))

# One team line of an official match sheet.
MATCH_SHEET_SCHEMA = _schema(
    ("sheet_id", _L), ("match_date", _D), ("home_team", _S), ("away_team", _S), ("team", _S),
    ("cautions", _I), ("dismissals", _I),
)


def _page_schema():
    """The parts of a match page's JSON the pipeline reads, every leaf as text.

    Leaves are declared as strings and cast afterwards, so a quoted number
    ("3000050") and a bare one (3000050) read the same.
    """
    team = _schema(("id", _S), ("name", _S), ("nickname", _S), ("boundname", _S), ("shortname", _S))
    person_role = T.StructType([
        T.StructField("person", _schema(("name", _S))),
        T.StructField("role", _schema(("id", _S))),
    ])
    match = T.StructType([
        T.StructField("id", _S), T.StructField("slug", _S), T.StructField("date", _S),
        T.StructField("status", _S),
        T.StructField("gameweek", _schema(("week", _S))),
        T.StructField("season", _schema(("opta_id", _S))),
        T.StructField("home_team", team), T.StructField("away_team", team),
        T.StructField("persons_role", T.ArrayType(person_role)),
    ])
    event = T.StructType([
        T.StructField("id", _S),
        T.StructField("match_event_kind", _schema(("id", _S), ("name", _S), ("collection", _S))),
        T.StructField("lineup", T.StructType([
            T.StructField("team", _schema(("id", _S))),
            T.StructField("person", _schema(("name", _S))),
        ])),
        T.StructField("minute", _S), T.StructField("clock", _S), T.StructField("period", _S),
        T.StructField("decision", _S),
    ])
    comment = T.StructType([
        T.StructField("match_comment_kind", _schema(("id", _S))),
        T.StructField("content", _S), T.StructField("time", _S), T.StructField("period", _S),
    ])
    page_props = T.StructType([
        T.StructField("match", match),
        T.StructField("events", T.ArrayType(event)),
        T.StructField("data", T.StructType([T.StructField("comments", T.ArrayType(comment))])),
    ])
    return T.StructType([T.StructField("next_data", T.StructType([
        T.StructField("props", T.StructType([T.StructField("pageProps", page_props)])),
    ]))])


# The payload of a match page as far as the warehouse reads it.
MATCH_PAYLOAD_SCHEMA = _page_schema()

# The next_data blob of a matchweek results page.
RESULTS_NEXT_DATA_SCHEMA = T.StructType([T.StructField("props", T.StructType([
    T.StructField("pageProps", T.StructType([
        T.StructField("matches", T.ArrayType(_schema(("slug", _S), ("status", _S)))),
        T.StructField("gameweekList", T.ArrayType(_schema(("id", _S), ("week", _S), ("date", _S)))),
    ])),
]))])
