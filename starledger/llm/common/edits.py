"""Join edits computed across the corpus back to their source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starledger.llm.common.frames import columns_except
from starledger.operators.joins import balanced_join

TEXT_KEY = ("doc_id", "version")


def with_text_version(docs: DataFrame) -> DataFrame:
    """Select texts with a non-null ID and add a `version` hash to distinguish different texts that share an ID."""
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.hash("text").alias("version"), "text"
    )


def join_edits(docs: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Left join documents to `edits_df` on `TEXT_KEY`. Edit columns are null for unmatched documents."""
    edit_cols = [name for name in edits_df.columns if name not in TEXT_KEY]
    document_struct = struct(*columns_except(docs, *edit_cols)).alias("document")
    keyed_df = docs.select("doc_id", F.hash("text").alias("version"), document_struct)
    return balanced_join(keyed_df, edits_df, TEXT_KEY, "left").select(
        "document.*", *edit_cols
    )
