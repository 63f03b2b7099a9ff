"""Responses of web services that were landed as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_json_responses(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """One row per object of the responses in a folder: each file is a JSON array or one document.

    The schema is fixed: missing keys are NULL and unknown ones are ignored. A file that is not
    valid JSON as a whole, or a value of another type, stops the job instead of losing rows.
    Empty files hold no response.
    """
    text = F.col("value")
    array = F.when(text.rlike(r"\A\s*\{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    # The parser ignores what follows a complete value, but not within the brackets around it.
    parsed = F.from_json(F.concat(F.lit("["), array, F.lit("]")), ArrayType(ArrayType(schema)), {"mode": "FAILFAST"})
    whole = F.when(F.size(parsed) == 1, parsed[0]).otherwise(F.raise_error(F.lit("a response is not one JSON value")))
    return spark.read.text(folder, wholetext=True).select(F.explode(whole).alias("row")).select("row.*")
