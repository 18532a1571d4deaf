"""Validate and parse the weekly feed's JSON responses: envelopes with a status and an entry array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.feeds import FLU
from epimart.ingest import verdicts
from epimart.operators.rows import repartition_evenly
from epimart.schemas import to_ddl

SUCCESS = 1

# Entries stay JSON strings until they are exploded into rows, and their fields are then read as
# strings. A type mismatch therefore cannot fail the parsing of an entry or its response.
ENVELOPE_SCHEMA = "result double, message string, epidata array<string>"
ENTRY_FIELDS = [
    name for name in (*FLU.raw_columns, *FLU.raw_extras) if name != "extra_columns"
]
ENTRY_SCHEMA = to_ddl(dict.fromkeys(ENTRY_FIELDS, "string"))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def is_json_object(body: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object. Never returns null.

    `from_json` ignores anything after the first value. The string is therefore wrapped in an array
    inside an outer object, which must parse to one element and exactly one additional key. That
    sentinel key is the input's hash, so the input cannot close the outer object and forge it.
    """
    sentinel_key = F.sha2(body, 256)
    wrapped = F.concat(
        F.lit('{"body":['), body, F.lit('],"'), sentinel_key, F.lit('":0}')
    )
    parsed = F.from_json(
        wrapped, "body array<struct<>>, unreadable string", _STRICT_JSON_OPTIONS
    )
    expected = F.struct(F.array(F.struct()), F.lit(None).cast("string"))
    has_expected_keys = F.json_object_keys(wrapped).eqNullSafe(
        F.array(F.lit("body"), sentinel_key)
    )
    return parsed.eqNullSafe(expected) & has_expected_keys


def judge_payloads(payloads: DataFrame) -> DataFrame:
    """Validate responses, adding `verdict`, `message`, `epidata` and that array's `row_count`.

    The last three are null if the request failed or the body is not a JSON object.
    """
    body, envelope = F.col("body"), F.col("envelope")
    is_parsable = verdicts.request_succeeded() & is_json_object(body)
    row_count = F.coalesce(F.array_size(envelope.epidata), F.lit(0))
    verdict = (
        F.when(~verdicts.request_succeeded(), verdicts.HTTP_ERROR)
        .when(envelope.isNull(), verdicts.MALFORMED)
        .when(~envelope.result.eqNullSafe(SUCCESS), verdicts.BAD_RESULT)
        .when(row_count == 0, verdicts.NO_ROWS)
        .otherwise(verdicts.OK)
    )
    parsed = F.when(
        is_parsable, F.from_json(body, ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    envelopes_df = repartition_evenly(payloads, "payload_id").withColumn(
        "envelope", parsed
    )
    return envelopes_df.select(
        *payloads.columns,
        verdict.alias("verdict"),
        "envelope.message",
        "envelope.epidata",
        F.when(envelope.isNotNull(), row_count).alias("row_count"),
    )


def payload_entries(payloads: DataFrame) -> DataFrame:
    """Explode accepted responses into one raw row per entry, with its position as `entry_no`.

    String fields are unchanged, and other types become compact JSON, so `1.50` becomes `1.5`.
    Unknown fields and explicit nulls are stored in `extra_columns`, a JSON array of name-value
    pairs. An entry that is not an object produces a row of nulls.
    """
    entries = F.when(F.col("verdict") == verdicts.OK, F.col("epidata"))
    return _to_raw_rows(judge_payloads(payloads), entries)


def accepted_entries(accepted: DataFrame) -> DataFrame:
    """Like `payload_entries`, but skip validation because the responses are already accepted."""
    return _to_raw_rows(
        accepted,
        F.from_json("body", "epidata array<string>", _STRICT_JSON_OPTIONS)["epidata"],
    )


def with_entry_fields(df: DataFrame) -> DataFrame:
    """Add `fields`, an array of each entry's `name`/`value` structs. Duplicate names keep the last value."""
    extra_pairs = F.coalesce(
        F.from_json("extra_columns", "array<array<string>>"), F.array()
    )
    known_pairs = (
        F.when(F.isnotnull(name), F.array(F.lit(name), name)) for name in ENTRY_FIELDS
    )
    reversed_pairs = F.reverse(
        F.concat(extra_pairs, F.array_compact(F.array(*known_pairs)))
    )

    def keep_last_occurrence(pair: Column, index: Column) -> Column:
        is_last = F.array_position("names", pair[0]) == index + 1
        return F.when(is_last, F.struct(pair[0].alias("name"), pair[1].alias("value")))

    return (
        df.withColumn("pairs", reversed_pairs)
        .withColumn("names", F.transform("pairs", lambda pair: pair[0]))
        .select(
            *df.columns,
            F.array_compact(F.transform("pairs", keep_last_occurrence)).alias("fields"),
        )
    )


def _to_raw_rows(payloads: DataFrame, entries: Column) -> DataFrame:
    entry_json = F.col("text")
    extra_pairs = F.transform(
        F.filter(
            F.map_entries(
                F.from_json(entry_json, "map<string, string>", _STRICT_JSON_OPTIONS)
            ),
            lambda field: ~field["key"].isin(ENTRY_FIELDS) | field["value"].isNull(),
        ),
        lambda field: F.array(field["key"], field["value"]),
    )
    return (
        payloads.select(
            "fetched_at",
            "payload_id",
            F.posexplode(_nullify_non_objects(F.col("body"), entries)),
        )
        .withColumnRenamed("col", "text")
        .withColumns(
            {
                "entry": F.from_json(entry_json, ENTRY_SCHEMA, _STRICT_JSON_OPTIONS),
                "pairs": extra_pairs,
            }
        )
        .select(
            "fetched_at",
            "payload_id",
            (F.col("pos") + 1).alias("entry_no"),
            "entry.*",
            F.when(F.array_size("pairs") > 0, F.to_json("pairs")).alias(
                "extra_columns"
            ),
        )
    )


def _nullify_non_objects(body: Column, entries: Column) -> Column:
    """Replace entries that are not JSON objects with null.

    When read as strings, an object and a string containing its JSON look identical. To distinguish
    them, a body that may contain such a string is parsed again with every string prefixed by `_`.
    """
    prefixed_body = F.regexp_replace(body, r'"((?:[^"\\]++|\\.)*+")', '"_$1')
    reparsed = F.from_json(
        prefixed_body, "_epidata array<string>", _STRICT_JSON_OPTIONS
    )["_epidata"]
    prefixed_entries = F.when(
        body.rlike(r'[\[,]\s*+"(?:\{|\\u007[bB])'), reparsed
    ).otherwise(F.array())
    return F.zip_with(
        entries,
        prefixed_entries,
        lambda entry, prefixed: F.when(
            F.coalesce(prefixed, entry).startswith("{"), entry
        ),
    )
