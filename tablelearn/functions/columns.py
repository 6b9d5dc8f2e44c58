"""Helpers for escaping and normalizing column names and for reusing expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, lit, lower, replace, trim

ColumnLike = Column | str

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def column(name: ColumnLike) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")


def header_name(cell: Column) -> Column:
    """Normalize a header cell to a column name, e.g. `` Bare Nuclei`` to ``bare_nuclei``."""
    return replace(lower(trim(cell)), lit(" "), lit("_"))


def plain_name(cell: str) -> str:
    """Normalize a schema field name like ``header_name``, also stripping a leading BOM."""
    return cell.removeprefix(BYTE_ORDER_MARK).strip(" ").lower().replace(" ", "_")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not each recompute it."""
    return explode_outer(array(expr))
