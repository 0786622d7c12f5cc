"""A persisted search index with incremental inserts, updates and deletes of incidents."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from runlens.functions.times import period_start
from runlens.operators.associations import ASSOCIATION_SCHEMA, learn_associations
from runlens.operators.meaning import (
    SEMANTIC_TEXT_COLUMN,
    SemanticIndex,
    with_semantic_text,
)
from runlens.operators.search import SearchIndex, build_postings, tokenize_incidents
from runlens.plans.backlog import UNINDEXED_INCIDENTS
from runlens.schemas import DATE, INT, LONG, SEARCH_RESULTS, TEXT, build_schema
from runlens.session import cut_lineage
from runlens.sources.store import Store
from runlens.sources.tables import HashPartitioning, Table

_DOCUMENTS_SCHEMA = build_schema(SEARCH_RESULTS, document_length=LONG)
_POSTINGS_SCHEMA = build_schema(
    term=TEXT,
    term_bucket=INT,
    query_id=TEXT,
    term_frequency=LONG,
    document_length=LONG,
    run_date=DATE,
)
# Rows with a null term hold the period's totals: document count and total term occurrences.
_STATISTICS_SCHEMA = build_schema(
    period=DATE, term=TEXT, documents=LONG, occurrences=LONG
)


class StoredIndex:
    """Documents, postings and statistics tables, all partitioned by incident period.

    Statistics are stored per period and summed on read, so an update recomputes only the affected
    periods. Documents are always written last, so a retry can use them to determine what an
    interrupted call left unfinished.
    """

    def __init__(self, store: Store, text: str = "incident_summary") -> None:
        self._store, self._text = store, text
        self._documents = store.run_table(f"{text}_index/documents", _DOCUMENTS_SCHEMA)
        postings = store.run_table(
            f"{text}_index/postings", _POSTINGS_SCHEMA, "run_date"
        )
        self._postings = replace(postings, sorted_by=("term_bucket", "term"))
        self._statistics = store.dated_table(
            f"{text}_index/statistics", _STATISTICS_SCHEMA, "period"
        )

    def exists(self) -> bool:
        """Return whether any incidents have been indexed."""
        return bool(self._statistics.partitions())

    def read(self) -> SearchIndex:
        """Read the current index, aggregating statistics across periods."""
        statistics = self._statistics.read()
        per_term = statistics.filter("term IS NOT NULL").groupBy("term")
        return SearchIndex(
            documents=self._documents.read(),
            postings=self._postings.read(),
            term_statistics=per_term.agg(
                F.sum("documents").alias("document_frequency")
            ),
            corpus_statistics=statistics.filter("term IS NULL").selectExpr(
                "sum(documents) AS document_count", "sum(occurrences) AS total_length"
            ),
        )

    def build(self, incidents: DataFrame) -> None:
        """Build the index from `incidents`, overwriting any existing contents."""
        documents = cut_lineage(tokenize_incidents(incidents, self._text))
        self._postings.overwrite(build_postings(documents))
        self._statistics.overwrite(self._count(self._postings.read(), documents))
        self._documents.overwrite(documents)

    def add(self, incidents: DataFrame, periods: Collection[str] | None = None) -> None:
        """Append incidents that are not yet indexed. If given, `periods` must cover all `incidents`."""
        new_incidents = incidents.join(
            self._documents.read(periods), "query_id", "left_anti"
        )
        documents = cut_lineage(tokenize_incidents(new_incidents, self._text))
        affected_periods = self._documents.partitions_of(documents)
        if not affected_periods:
            return
        orphaned_postings = self._postings.read(affected_periods).join(
            documents, "query_id", "left_semi"
        )
        if orphaned_postings.isEmpty():
            self._postings.append(build_postings(documents))
        else:
            self._postings.append_missing(
                build_postings(documents), ["query_id", "term"], orphaned_postings
            )
        merged_docs = self._documents.read(affected_periods).unionByName(
            documents.drop("terms")
        )
        self._statistics.replace_partitions(
            self._count(self._postings.read(affected_periods), merged_docs)
        )
        self._documents.append(documents)

    def refresh(self, changed: DataFrame, incidents: DataFrame) -> None:
        """Delete every `query_id` in `changed`, then reindex those still present in `incidents`."""
        documents = cut_lineage(tokenize_incidents(incidents, self._text))
        ids = changed.select("query_id")
        new_docs = documents.drop("terms")
        stale_docs = self._documents.read().join(ids, "query_id", "left_semi")
        affected_periods = self._documents.partitions_of(
            stale_docs.unionByName(new_docs)
        )
        self._postings.replace_rows(ids, build_postings(documents))

        unchanged_docs = self._documents.read(affected_periods).join(
            ids, "query_id", "left_anti"
        )
        merged_docs = unchanged_docs.unionByName(new_docs)
        empty_periods = affected_periods - self._documents.partitions_of(merged_docs)
        statistics = self._count(self._postings.read(affected_periods), merged_docs)
        self._statistics.replace_partitions(statistics, empty_periods)
        self._documents.replace_rows(ids, new_docs)

    def compact(self) -> None:
        """Compact accumulated refreshes into the postings and documents partitions."""
        self._postings.compact()
        self._documents.compact()

    def _count(self, postings: DataFrame, documents: DataFrame) -> DataFrame:
        per_term = postings.select("run_date", "term", "term_frequency")
        per_document = documents.selectExpr(
            "date(start_time)", "NULL", "document_length"
        )
        return (
            per_term.union(per_document)
            .groupBy(
                period_start(col("run_date"), self._store.grain).alias("period"), "term"
            )
            .agg(
                count("*").alias("documents"),
                F.sum("term_frequency").alias("occurrences"),
            )
        )


class StoredSemanticIndex:
    """A persisted semantic search index, made up of a term index and learned associations."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self.terms = StoredIndex(store, SEMANTIC_TEXT_COLUMN)
        location = store.location(f"{SEMANTIC_TEXT_COLUMN}_index/associations")
        self._associations = Table(
            store.spark,
            location,
            ASSOCIATION_SCHEMA,
            HashPartitioning("clue", store.buckets),
        )

    def learn(self, search_log: DataFrame | None = None) -> None:
        """Recompute the associations from all stored incidents and the optional search log."""
        self._associations.overwrite(
            learn_associations(self._store.incidents.read(), search_log)
        )

    def read(self) -> SemanticIndex:
        """Read the current index. It matches on stems only until `learn` has run."""
        return SemanticIndex(self.terms.read(), self._associations.read())


def index_pending_incidents(store: Store) -> None:
    """Add incidents stored since the last run to both indexes, without scanning older partitions."""
    if pending_since := UNINDEXED_INCIDENTS.since(store):
        incidents = store.incidents.read_since(pending_since)
        periods = store.incidents.partitions_of(incidents)
        StoredIndex(store).add(incidents, periods)
        StoredSemanticIndex(store).terms.add(with_semantic_text(incidents), periods)
        UNINDEXED_INCIDENTS.clear(store)


def get_existing_indexes(store: Store) -> list[StoredIndex]:
    """Return whichever of the keyword and semantic indexes have been built in `store`."""
    indexes = (StoredIndex(store), StoredSemanticIndex(store).terms)
    return [index for index in indexes if index.exists()]
