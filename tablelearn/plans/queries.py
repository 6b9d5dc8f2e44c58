"""What queries over a folder of tables share."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablelearn.errors import NothingToLearn

Query = Callable[[SparkSession, str], DataFrame]

logger = logging.getLogger(__name__)


def model_query(schema: str, unscored: Query | None = None) -> Callable[[Query], Query]:
    """Declare the columns of a query that fits a model.

    With nothing to learn it logs why. It then gives the rows of ``unscored``, with nulls in the
    columns that they lack, or no rows if all of them would have come from the model.
    """

    def declare(query: Query) -> Query:
        @wraps(query)
        def declared(spark: SparkSession, data_dir: str) -> DataFrame:
            fields = StructType.fromDDL(schema)
            try:
                result = query(spark, data_dir)
            except NothingToLearn as reason:
                logger.warning("%s has no model: %s", query.__name__, reason)
                result = unscored(spark, data_dir) if unscored else spark.range(0)
                absent = [name for name in fields.names if name not in result.columns]
                result = result.withColumns(dict.fromkeys(absent, lit(None)))
            return result.select(
                [col(field.name).cast(field.dataType) for field in fields]
            )

        return declared

    return declare
