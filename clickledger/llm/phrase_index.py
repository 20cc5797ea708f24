"""A positional inverted index of a corpus, stored as Parquet and searched with joins.

Each task indexes its input partition and sorts the postings locally by term. Building the index
therefore needs no shuffle, and even the longest posting list is spread evenly across all files.

A search starts from the posting list of each phrase's rarest term, shifted by that term's offset in
the phrase, and intersects it with that of the second rarest. Postings of more common terms are
checked only for the remaining candidate documents. Only built-in functions run on the executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from clickledger.llm.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    doc_id,
    doc_key,
    doc_hash64,
    lower_ascii,
    extract_words,
)
from clickledger.operators.lookup import BROADCAST_BYTES, join_lookup
from clickledger.workspace import Scratch, stored, write_table

# An empty word is appended to every document, so its position gives the document's word count.
_END_SENTINEL = ""
_MATCH_COLUMNS = ["phrase_id", "doc_no", "start", "length"]


def _hash_term(word: Column) -> Column:
    return xxhash64(lower_ascii(word))


def text_terms() -> Column:
    """Tokenize the ``text`` column into terms: 64-bit hashes of lowercased alphanumeric words."""
    return transform(extract_words(ALPHANUMERIC_WORD_PATTERN), _hash_term)


class PhraseIndex:
    """A positional index stored at ``path``. Lookups up to ``broadcast_bytes`` are broadcast."""

    def __init__(
        self, spark: SparkSession, path: str, broadcast_bytes: int = BROADCAST_BYTES
    ):
        self._spark = spark
        self._path = path
        self._broadcast_bytes = broadcast_bytes

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word of every document and write the index to a new directory."""
        words = concat(extract_words(ALPHANUMERIC_WORD_PATTERN), lit([_END_SENTINEL]))
        postings = docs.select(doc_hash64(), "text").select(
            "doc_no", posexplode(words).alias("position", "word")
        )
        postings = postings.select(
            _hash_term(col("word")).alias("term"), "doc_no", "position"
        )
        write_table(postings.sortWithinPartitions("term"), f"{path}/postings")
        write_table(docs.select(doc_hash64(), doc_id(), doc_key()), f"{path}/documents")
        return cls(docs.sparkSession, path)

    def postings(self) -> DataFrame:
        """Return ``term, doc_no, position`` for each word occurrence in the corpus."""
        schema = "term bigint, doc_no bigint, position int"
        return self._spark.read.schema(schema).parquet(f"{self._path}/postings")

    def documents(self) -> DataFrame:
        """Return ``doc_no, doc_id, doc_key, n_words`` for each indexed row."""
        schema = "doc_no bigint, doc_id bigint, doc_key string"
        docs = self._spark.read.schema(schema).parquet(f"{self._path}/documents")
        sentinels = self.postings().filter(
            col("term") == _hash_term(lit(_END_SENTINEL))
        )
        return docs.join(
            sentinels.groupBy("doc_no").agg(F.max("position").alias("n_words")),
            "doc_no",
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id, doc_no, start, length, exact`` for every phrase match.

        ``phrases`` has a unique ``phrase_id`` and ``terms`` as produced by ``text_terms``. Each
        phrase is anchored at an occurrence of its rarest term, which determines ``start``. It
        matches if every other term is within ``slop`` words of its expected position, and is
        ``exact`` if no term is displaced. A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative")
        with Scratch(self._spark, "search") as scratch:
            terms = scratch.store(self._ranked_terms(phrases, scratch))
            anchor_postings = self._join(
                self.postings(), terms.filter("rarity = 1"), "term", "inner"
            )
            candidates = anchor_postings.selectExpr(
                "phrase_id",
                "doc_no",
                "position - offset AS start",
                "length",
                "true AS exact",
            )
            candidates = scratch.store(candidates)

            second_rarest = terms.filter("rarity = 2").withColumn("needed", lit(1))
            pair_matches = scratch.store(
                self._intersect(candidates, second_rarest, self.postings(), slop)
            )

            remaining_terms = terms.filter("rarity > 2").withColumn(
                "needed", col("length") - 2
            )
            candidate_docs = scratch.store(pair_matches.select("doc_no").distinct())
            candidate_postings = self._join(
                self.postings(), candidate_docs, "doc_no", "left_semi"
            )
            matches = (
                self._intersect(pair_matches, remaining_terms, candidate_postings, slop)
                .unionByName(pair_matches.filter("length = 2"))
                .unionByName(candidates.filter("length = 1").distinct())
            )
            return stored(matches, "matches")

    def _join(
        self, df: DataFrame, lookup: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        return join_lookup(df, lookup, [join_key], self._broadcast_bytes, how)

    def _lists(self, postings: DataFrame, terms: DataFrame) -> DataFrame:
        return self._join(postings, terms.select("term"), "term", "left_semi")

    def _ranked_terms(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each phrase's terms with ``offset`` and ``rarity`` rank (1 is least frequent)."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        terms = scratch.store(terms)
        term_counts = (
            self._lists(self.postings().select("term"), terms).groupBy("term").count()
        )
        rank_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        with_counts = self._join(terms, scratch.store(term_counts), "term", "left")
        return with_counts.withColumn("rarity", row_number().over(rank_window)).drop(
            "count"
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates where every given term of the phrase has a posting within ``slop``."""
        required_terms = terms.select("phrase_id", "term", "offset", "needed")
        probes = (
            self._join(candidates, required_terms, "phrase_id", "inner")
            .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
            .withColumn("position", expr("start + offset + shift"))
        )
        return (
            probes.join(self._lists(postings, terms), ["term", "doc_no", "position"])
            .groupBy(*_MATCH_COLUMNS, "needed")
            .agg(
                expr("size(collect_set(offset)) AS near"),
                expr(
                    "size(collect_set(offset) FILTER (WHERE exact AND shift = 0)) AS right"
                ),
            )
            .filter("near = needed")
            .select(*_MATCH_COLUMNS, (col("right") == col("needed")).alias("exact"))
        )
