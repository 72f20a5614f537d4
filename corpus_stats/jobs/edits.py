"""A statistics table that is updated incrementally as its source paragraphs are edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, when

from corpus_stats import schemas
from corpus_stats.operators.counting import with_mean_and_variance, word_moments
from corpus_stats.operators.paragraphs import deduplicate_paragraphs
from corpus_stats.operators.summaries import net_moments, negate_moments
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group
from corpus_stats.sources.store import TableSpec, TableStore

_ORIGINALS_LABEL = "original paragraphs"


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    latest_first = [desc("edited_at"), desc("edit_id")]
    return top_n_per_group(edits, ["para_id"], latest_first, 1, "place").drop("place")


class EditableStatsTable:
    """Word statistics for a paragraph table, maintained under inserts, updates and deletes.

    For each paragraph, the edit with the latest ``edited_at`` wins, with ties going to the highest
    ``edit_id``. It is committed atomically with its statistics delta, so edits can safely arrive
    out of order, be split across calls or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        edits_schema = (
            "para_id BIGINT, edited_at TIMESTAMP, edit_id BIGINT, text STRING"
        )
        table_specs = {
            "stats": TableSpec(schemas.WORD_MOMENTS, net_moments),
            "edits": TableSpec(edits_schema, _get_latest_edits),
        }
        self.store = TableStore(spark, path, table_specs)

    def create(self, paragraphs: DataFrame) -> None:
        """Load the initial statistics from the unedited paragraphs, unless already loaded."""
        self.store.upsert(
            {"stats": word_moments(deduplicate_paragraphs(paragraphs))},
            load=_ORIGINALS_LABEL,
        )

    def apply_edits(self, edits: DataFrame, paragraphs: DataFrame) -> bool:
        """Retract each edited paragraph's previous word counts and add its new ones.

        ``paragraphs`` is the original table; only rows that have edits are tokenized. Returns
        whether any new edit was applied.
        """
        if not self.store.is_applied(_ORIGINALS_LABEL):
            raise RuntimeError(f"create the table before editing it: {self.store.path}")
        changes = materialize(self._superseding(edits))
        if changes.isEmpty():
            return False
        first_edit_ids = LookupTable(
            changes.filter(col("applied").isNull()).select("para_id"), "para_id"
        )
        originals = deduplicate_paragraphs(first_edit_ids.join(paragraphs, "semi"))
        old_texts = originals.select("text").unionByName(changes.select("applied.text"))
        additions = word_moments(changes)
        retractions = negate_moments(word_moments(old_texts))
        delta = net_moments(additions.unionByName(retractions))
        return self.store.upsert({"stats": delta, "edits": changes.drop("applied")})

    def read(self) -> DataFrame:
        """Return statistics for the words that still occur in at least one paragraph."""
        return with_mean_and_variance(self.store.read("stats"))

    def _superseding(self, edits: DataFrame) -> DataFrame:
        """Return each paragraph's latest edit if it is newer than the ``applied`` edit, if any."""
        # For the statistics, a deleted paragraph is equivalent to one with null text.
        text = when(~col("is_delete"), col("text")).alias("text")
        incoming = _get_latest_edits(
            edits.select("para_id", "edited_at", "edit_id", text)
        )
        version = struct("edited_at", "edit_id")
        applied = self.store.read("edits").select(
            "para_id", struct(version.alias("version"), "text").alias("applied")
        )
        return incoming.join(applied, "para_id", "left").filter(
            col("applied").isNull() | (version > col("applied.version"))
        )
