"""Landed API bodies: validity checks and typed parsing.

A body is usable when it parses as a JSON object. ``json_problem`` names
what is wrong with the others (null body, invalid JSON, JSON that is not an
object); loads skip those rows and the quarantine report lists them.
Usable bodies are parsed with ``from_json`` and a declared schema, so a
missing list is null and an empty list is an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.columns import col


def json_problem(body) -> Column:
    """``null body``, ``invalid json``, ``not an object`` or null for a JSON object."""
    b = col(body)
    # Set in brackets, one JSON value is an array of length 1; text after the
    # value makes it invalid. Neither function limits the size of a body or
    # minds repeated keys.
    single = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return (F.when(b.isNull(), F.lit("null body"))
            .when(~F.coalesce(single, F.lit(False)), F.lit("invalid json"))
            .when(F.json_object_keys(b).isNull(), F.lit("not an object")))


def is_json_object(body) -> Column:
    return F.coalesce(json_problem(body).isNull(), F.lit(False))


def parse(body, schema: StructType) -> Column:
    return F.from_json(col(body), schema)


def malformed_payloads(payloads: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed pages and run-history responses whose body cannot be read.

    Responses with an error status but a readable body are not listed; their
    status is handled where they are used.
    """
    pages = payloads.select(
        F.lit("landed_payloads").alias("source"), F.col("payload_id").alias("id"),
        json_problem("body").alias("reason"), "landed_at",
        F.length("body").alias("body_length"))
    answers = responses.select(
        F.lit("history_responses").alias("source"), F.col("response_id").alias("id"),
        json_problem("body").alias("reason"), F.col("requested_at").alias("landed_at"),
        F.length("body").alias("body_length"))
    return pages.unionByName(answers).where(F.col("reason").isNotNull())
