"""Text without the differences that people don't mean."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def _decomposed(texts: pa.Array) -> pa.Array:
    """Unicode compatibility decomposition, which Spark has no function for."""
    return pc.utf8_normalize(texts, form="NFKD")


def without_accents(text: Column) -> Column:
    """The text in lower case, without accents and with plain forms of special letters."""
    return F.lower(F.regexp_replace(_decomposed(text), r"\p{M}", ""))
