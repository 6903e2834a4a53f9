"""Document schema conventions and helpers shared by all operators.

A document has a ``doc_id`` and a ``text``. Null text is treated as empty. Ids may be null or
duplicated, so rows are identified by their full content, and null ids sort last.
Other columns are nested in a struct to avoid name collisions with intermediate columns.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of keys or positions to broadcast to avoid shuffling the texts. Each takes under 100 bytes.
MAX_BROADCAST_KEYS = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, mapping null to empty and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct and add a ``key`` (id and content hash) shared only by identical rows."""
    content_hash = F.xxhash64("doc.text", F.to_json(F.col("doc").dropFields("text")))
    nested_df = docs.select(F.struct("*").alias("doc"))
    return nested_df.select(
        F.struct(
            F.col("doc.doc_id").alias("doc_id"), content_hash.alias("content")
        ).alias("key"),
        "doc",
    )


def dedup_priority(*order_by: Column) -> Column:
    """Build a sort key whose minimum is the row to keep: ``order_by``, then ``key`` (null ids last), then ``row``."""
    return F.struct(*order_by, F.isnull("key.doc_id").alias("nameless"), "key", "row")


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter ``docs`` using a ``key`` and ``kept`` flag for every row, keeping at most one of any identical rows.

    Only the keys of dropped rows are joined. They are broadcast if there are at most ``max_broadcast``
    of them; otherwise the documents are shuffled once.
    """
    dropped_keys = decisions.groupBy("key").agg(
        F.max("kept").alias("once"), F.min("kept").alias("whole")
    )
    dropped_keys = materialize(
        dropped_keys.filter("NOT whole").drop("whole"), "dropped-rows"
    )
    num_keys, num_partially_kept = dropped_keys.agg(
        F.count("*"), F.count_if("once")
    ).first()

    def join_on_key(keys: DataFrame, how: str) -> DataFrame:
        return with_doc_key(docs).join(
            F.broadcast(keys) if num_keys <= max_broadcast else keys, "key", how
        )

    deduplicated_df = join_on_key(dropped_keys, "left_anti")
    if num_partially_kept:
        deduplicated_df = deduplicated_df.union(
            join_on_key(dropped_keys.filter("once"), "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated_df.select("doc.*")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
