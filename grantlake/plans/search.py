"""Search over the project search table: vector, keyword and hybrid.

A table of search requests is answered in one job; a single request is a
one-row table.  Requests are validated first, filters (country, year
bounds) apply before ranking, and only the final hits are joined back to
document fields.

* Vector search: exact k nearest documents by cosine, dot or Euclidean
  distance (``grantlake.operators.knn``).
* Keyword search: BM25 over title and abstract (``grantlake.operators.bm25``).
* Hybrid search: reciprocal rank fusion of the two lists,
  ``sum(1 / (60 + rank))`` (Cormack et al., 2009), ties by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.text import WHITESPACE_CLASS, tokens, utrim
from grantlake.operators.bm25 import best_matches, doc_frequencies, index_blocks
from grantlake.operators.knn import knn
from grantlake.plans.catalogue import project_country_pairs, sorted_countries
from grantlake.plans.gold import StarModel, cached_model
from grantlake.sources.landing import Landing, stored

VECTOR_DIM = 384
MAX_K = 50
RRF_OFFSET = 60
# Highlight snippets: words shown either side of the first match, and the
# field length (in words) below which the whole field is shown.
SNIPPET_AFFIX_WORDS = 8
SNIPPET_THRESHOLD_WORDS = 30

HIT_FIELDS = ["id", "project_id", "title", "abstract", "country", "year"]


def query_error(check_vector: bool = True, dim: int = VECTOR_DIM) -> Column:
    """The first failed check of a search request, or null when it is valid."""
    q = utrim("q")
    error = (F.when(q.isNull() | (q == ""), F.lit("empty_q"))
             .when((F.col("k") < 1) | (F.col("k") > MAX_K), F.lit("bad_k"))
             .when((F.col("year_min") < 0) | (F.col("year_max") < 0), F.lit("bad_year"))
             .when(F.col("year_min").isNotNull() & F.col("year_max").isNotNull()
                   & (F.col("year_min") > F.col("year_max")), F.lit("empty_year_range")))
    if check_vector:
        error = error.when(F.col("q_embedding").isNull() | (F.size("q_embedding") != dim),
                           F.lit("no_vector"))
    return error


def validate(queries: DataFrame) -> DataFrame:
    """(query_id, ok, error) for every request."""
    err = query_error()
    return queries.select("query_id", err.isNull().alias("ok"), err.alias("error"))


def valid_queries(queries: DataFrame, check_vector: bool = True) -> DataFrame:
    return queries.where(query_error(check_vector).isNull())


def vector_problem(dim: int = VECTOR_DIM) -> Column:
    """Why a stored vector cannot be used ('missing', 'wrong_length', 'not_finite', 'zero')."""
    e = F.col("embedding")
    not_finite = F.exists(e, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (F.when(e.isNull(), F.lit("missing"))
            .when(F.size(e) != dim, F.lit("wrong_length"))
            .when(not_finite, F.lit("not_finite"))
            .when(F.forall(e, lambda x: x == 0), F.lit("zero")))


def vector_problems(docs: DataFrame) -> DataFrame:
    """(id, problem, dims) for stored vectors that cannot be used."""
    return (docs.select("id", vector_problem().alias("problem"),
                        F.size("embedding").alias("dims"))
            .where(F.col("problem").isNotNull())
            .select("id", "problem", F.when(F.col("problem") == "missing", None)
                    .otherwise(F.col("dims")).cast("int").alias("dims")))


def valid_documents(docs: DataFrame) -> DataFrame:
    return docs.where(vector_problem().isNull())


def similarity(distance: Column) -> Column:
    """1 - distance rounded half-even to 6 decimals."""
    return F.bround(F.lit(1.0) - distance, 6)


def vector_search(docs: DataFrame, queries: DataFrame, metric: str = "cosine") -> DataFrame:
    """Exact k nearest valid documents per valid request, filters ignored."""
    hits = knn(valid_documents(docs), valid_queries(queries), metric=metric)
    ids = docs.select("id", "project_id")
    return hits.join(ids, "id").select("query_id", "rank", "id", "project_id", "distance",
                                       similarity(F.col("distance")).alias("similarity"))


def filtered_vector_hits(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Cosine k nearest documents after each request's country and year filters."""
    hits = knn(valid_documents(docs), valid_queries(queries), metric="cosine", use_filters=True)
    return hits.join(docs.select(*HIT_FIELDS), "id").select(
        "query_id", "rank", *HIT_FIELDS, similarity(F.col("distance")).alias("similarity"))


def search_text() -> Column:
    """The keyword-searchable text of a document: title, a space, abstract."""
    return F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("abstract", F.lit("")))


# Format of the stored index tables; a new format never reuses older tables.
INDEX_FORMAT = "i5"


class SearchIndex:
    """Structures derived from one version of the search table.

    The inverted index (for BM25) and vector cells (for
    approximate k-NN) are built once per version.  With a ``lake`` and a
    ``tag`` identifying the version, they are written below
    ``<lake>/search_index`` with the tag as marker and reused while the tag
    matches; without a lake they serve this object only.
    """

    def __init__(self, docs: DataFrame, lake=None, tag: str | None = None):
        self.docs = docs
        self.lake = lake
        self.tag = f"{tag}-{INDEX_FORMAT}" if tag else None
        self._built: dict[str, DataFrame] = {}

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._built:
            if self.lake is None or self.tag is None:
                self._built[name] = stored(build(), f"search-{name}")
            elif self.lake.has("search_index", name, self.tag):
                self._built[name] = self.lake.read("search_index", name)
            else:
                self._built[name] = self.lake.write(build(), "search_index", name, tag=self.tag)
        return self._built[name]

    def blocks(self) -> DataFrame:
        return self._table("blocks", lambda: index_blocks(self.docs, search_text()))

    def frequencies(self) -> DataFrame:
        return self._table("frequencies", lambda: doc_frequencies(self.blocks()))

    def centres(self) -> DataFrame:
        """(cell, centre): k-means centres of the valid document vectors (cosine)."""
        from grantlake.operators.cells import centre_table, centres, fit_cells
        valid = valid_documents(self.docs).select("id", "embedding")
        return self._table("centres", lambda: centre_table(
            self.docs.sparkSession, centres(fit_cells(valid))))

    def centre_matrix(self):
        from grantlake.operators.cells import centre_matrix
        return centre_matrix(self.centres())

    def cells(self) -> DataFrame:
        """Valid documents with their vector cell: (id, project_id, embedding, cell, centre_similarity)."""
        from grantlake.operators.cells import assign_cells

        def build():
            valid = valid_documents(self.docs).select("id", "project_id", "embedding")
            return assign_cells(valid, self.centre_matrix())
        return self._table("cells", build)


def keyword_hits(docs: DataFrame, queries: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """BM25 top k per request over title and abstract, after the request's filters."""
    index = index or SearchIndex(docs)
    found = best_matches(index.blocks(), index.frequencies(), queries)
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id"))
    top = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(MAX_K))
    return (top.where(F.col("rank") <= F.col("k")).join(docs.select("id", "project_id"), "id")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "id", "project_id",
                    "score"))


def keyword_search(docs: DataFrame, queries: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """Keyword search for requests valid apart from the query vector."""
    return keyword_hits(docs, valid_queries(queries, check_vector=False), index)


def hybrid(docs: DataFrame, queries: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """Reciprocal rank fusion of the filtered vector and keyword lists, top k per request."""
    asks = valid_queries(queries)
    vec = filtered_vector_hits(docs, asks).select("query_id", "id", "rank", "similarity")
    kw = keyword_hits(docs, asks.where(~F.col("vector_only")), index).select(
        "query_id", "id", "rank", F.lit(None).cast("double").alias("similarity"))
    rrf = F.lit(1.0) / (F.lit(RRF_OFFSET) + F.col("rank"))
    fused = (vec.unionByName(kw).groupBy("query_id", "id")
             .agg(F.sum(rrf).alias("fused"), F.max("similarity").alias("similarity")))
    w = Window.partitionBy("query_id").orderBy(F.col("fused").desc(), F.col("id"))
    top = (fused.join(asks.select("query_id", "k"), "query_id")
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= F.col("k")))
    return top.join(docs.select(*HIT_FIELDS), "id").select(
        "query_id", F.col("rank").cast("int").alias("rank"), *HIT_FIELDS, "similarity", "fused")


def _snippet(field: str, terms: Column) -> Column:
    words = F.filter(F.split(F.coalesce(F.col(field), F.lit("")), WHITESPACE_CLASS + "+"),
                     lambda w: w != "")
    hits = F.transform(words, lambda w: F.arrays_overlap(tokens(w), terms))
    marked = F.zip_with(words, hits, lambda w, h: F.when(
        h, F.concat(F.lit("<mark>"), w, F.lit("</mark>"))).otherwise(w))
    n = F.size(words)
    first = F.array_position(hits, True)
    start = F.greatest(first - SNIPPET_AFFIX_WORDS, F.lit(1))
    stop = F.least(first + SNIPPET_AFFIX_WORDS, n)
    part = F.slice(marked, start, stop - start + 1)
    return (F.when(first == 0, F.lit(None).cast("string"))
            .when(n < SNIPPET_THRESHOLD_WORDS, F.array_join(marked, " "))
            .otherwise(F.array_join(part, " ")))


def highlight(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``highlights``: field -> snippet with matches in <mark>, for matching fields only."""
    terms = queries.select("query_id", F.array_distinct(tokens("q")).alias("_terms"))
    t = F.col("_terms")
    snippets = F.map_filter(
        F.create_map(F.lit("title"), _snippet("title", t), F.lit("abstract"), _snippet("abstract", t)),
        lambda k, v: v.isNotNull())
    return hits.join(terms, "query_id").withColumn("highlights", snippets).drop("_terms")


def with_catalogue(hits: DataFrame, model: StarModel) -> DataFrame:
    """Add each hit project's programme codes and participant countries ([] when unknown)."""
    ids = hits.select(F.col("id").alias("projectID")).distinct()
    codes = (model.bridge_project_program.join(ids, "projectID", "left_semi")
             .join(model.dim_program.select("program_id", "program_code"), "program_id")
             .select("projectID", "program_code").distinct()
             .groupBy("projectID").agg(F.array_sort(F.collect_list("program_code")).alias("programs")))
    pairs = project_country_pairs(model.fact_funding, model.dim_organization).join(
        ids, "projectID", "left_semi")
    countries = sorted_countries(pairs)
    empty = F.array().cast("array<string>")
    return (hits.join(codes.withColumnRenamed("projectID", "id"), "id", "left")
            .join(countries.withColumnRenamed("projectID", "id"), "id", "left")
            .select(*hits.columns, F.coalesce("programs", empty).alias("programs"),
                    F.coalesce("countries", empty).alias("countries")))


def facets(docs: DataFrame) -> DataFrame:
    """Search facet counts: (facet, value, count) for country and year."""
    pairs = docs.select(F.explode(F.array(
        F.struct(F.lit("country").alias("facet"), F.col("country").alias("value")),
        F.struct(F.lit("year").alias("facet"), F.col("year").cast("string").alias("value")),
    )).alias("f")).select("f.facet", "f.value").where(F.col("value").isNotNull())
    return pairs.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))


# -- jobs over a landing folder (search table = indexed_docs) ----------------

def _tables(spark: SparkSession, landed_dir: str):
    landing = Landing(spark, landed_dir)
    return landing.indexed_docs, landing.search_queries


def landed_index(spark: SparkSession, landed_dir: str) -> SearchIndex:
    """The search index of the landed search table, kept in the lake per table version."""
    from grantlake.session import lake_dir_for
    from grantlake.sources.landing import Lake, landing_fingerprints
    lake = Lake(spark, lake_dir_for(spark, landed_dir))
    tag = landing_fingerprints(spark, landed_dir, ["indexed_docs"])["indexed_docs"]
    return SearchIndex(Landing(spark, landed_dir).indexed_docs, lake, tag)


def validate_search_queries(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Validation verdict for every search request."""
    return validate(_tables(spark, landed_dir)[1])


def vector_quality_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stored search vectors that cannot be used."""
    return vector_problems(_tables(spark, landed_dir)[0])


def vector_knn_cosine(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Exact cosine k nearest documents per request."""
    return vector_search(*_tables(spark, landed_dir), metric="cosine")


def vector_knn_l2(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Exact Euclidean k nearest documents per request."""
    return vector_search(*_tables(spark, landed_dir), metric="l2")


def vector_knn_dot(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Exact inner-product k nearest documents per request."""
    return vector_search(*_tables(spark, landed_dir), metric="dot")


def filtered_vector_search(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Vector-only search as served: filters, cosine ranking, hit fields."""
    docs, queries = _tables(spark, landed_dir)
    return filtered_vector_hits(docs, valid_queries(queries))


def keyword_search_bm25(spark: SparkSession, landed_dir: str) -> DataFrame:
    """BM25 keyword search, filtered, top k per request."""
    return keyword_search(*_tables(spark, landed_dir), landed_index(spark, landed_dir))


def hybrid_search(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Default search: fused keyword and vector rankings with hit fields."""
    return hybrid(*_tables(spark, landed_dir), landed_index(spark, landed_dir))


def search_highlights(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Hybrid hits with highlighted snippets of matching fields."""
    docs, queries = _tables(spark, landed_dir)
    hits = hybrid(docs, queries, landed_index(spark, landed_dir)).select(
        "query_id", "rank", "id", "title", "abstract")
    return highlight(hits, queries).select("query_id", "rank", "id", "highlights")


def search_hits_with_catalogue(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Hybrid hits with the projects' programmes and participant countries."""
    docs, queries = _tables(spark, landed_dir)
    return with_catalogue(hybrid(docs, queries, landed_index(spark, landed_dir)),
                          cached_model(spark, landed_dir))


def approximate_search(docs: DataFrame, queries: DataFrame, index: SearchIndex | None = None,
                       **kwargs) -> DataFrame:
    """Cosine k nearest documents scored within probed vector cells (see operators.cells)."""
    from grantlake.operators.cells import approximate_knn as cell_knn
    index = index or SearchIndex(docs)
    celled = index.cells()
    hits = cell_knn(celled.select("id", "embedding", "cell"), index.centre_matrix(),
                    valid_queries(queries), **kwargs)
    return hits.join(celled.select("id", "project_id"), "id").select(
        "query_id", "rank", "id", "project_id", "distance",
        similarity(F.col("distance")).alias("similarity"))


def vector_cell_assignments(docs: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """Valid documents with their vector cell and similarity to the cell centre."""
    index = index or SearchIndex(docs)
    return index.cells().select("id", "project_id", "cell", "centre_similarity")


def approximate_knn(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate cosine k nearest documents per request (cell-pruned)."""
    return approximate_search(*_tables(spark, landed_dir), landed_index(spark, landed_dir))


def vector_cells(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cell assignments of the search vectors (built once per search-table version)."""
    docs = _tables(spark, landed_dir)[0]
    return vector_cell_assignments(docs, landed_index(spark, landed_dir))


def facet_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Search documents per country and per year."""
    return facets(_tables(spark, landed_dir)[0])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).  Exact search is written as a cross product of
# requests and documents, which is fine for checking small tables.

def _sql_query_error(check_vector: bool = True) -> str:
    from grantlake.plans.silver import sql_trim
    vector = (f"WHEN q_embedding IS NULL OR len(q_embedding) <> {VECTOR_DIM} THEN 'no_vector' "
              if check_vector else "")
    return (f"CASE WHEN q IS NULL OR {sql_trim('q')} = '' THEN 'empty_q' "
            f"WHEN k < 1 OR k > {MAX_K} THEN 'bad_k' "
            f"WHEN year_min < 0 OR year_max < 0 THEN 'bad_year' "
            f"WHEN year_min IS NOT NULL AND year_max IS NOT NULL AND year_min > year_max "
            f"THEN 'empty_year_range' {vector}END")


_SQL_PROBLEM = (f"CASE WHEN embedding IS NULL THEN 'missing' "
                f"WHEN len(embedding) <> {VECTOR_DIM} THEN 'wrong_length' "
                f"WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) "
                f"THEN 'not_finite' "
                f"WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero' END")

SQL_TOKENS = r"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"

VALIDATE_SEARCH_QUERIES_SQL = f"""
SELECT query_id, err IS NULL AS ok, err AS error
FROM (SELECT query_id, {_sql_query_error()} AS err FROM search_queries)
"""

VECTOR_QUALITY_CHECK_SQL = f"""
SELECT id, problem,
       CASE WHEN problem = 'missing' THEN NULL ELSE CAST(len(embedding) AS INTEGER) END AS dims
FROM (SELECT id, embedding, {_SQL_PROBLEM} AS problem FROM indexed_docs)
WHERE problem IS NOT NULL
"""

_SQL_VALID = f"""
vq AS (SELECT * FROM search_queries WHERE ({_sql_query_error()}) IS NULL),
vqk AS (SELECT * FROM search_queries WHERE ({_sql_query_error(False)}) IS NULL),
vd AS (SELECT * FROM indexed_docs WHERE ({_SQL_PROBLEM}) IS NULL)"""

_SQL_DISTANCE = {
    "cosine": "1 - list_cosine_similarity(CAST(q.q_embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[]))",
    "dot": "1 - list_inner_product(CAST(q.q_embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[]))",
    "l2": "list_distance(CAST(q.q_embedding AS DOUBLE[]), CAST(d.embedding AS DOUBLE[]))",
}

_SQL_FILTER = ("(q.country IS NULL OR d.country = q.country) "
               "AND (q.year_min IS NULL OR d.year >= q.year_min) "
               "AND (q.year_max IS NULL OR d.year <= q.year_max)")


def _sql_knn(metric: str, filtered: bool, queries: str = "vq") -> str:
    where = f"WHERE {_SQL_FILTER}" if filtered else ""
    return f"""
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM (
      SELECT q.query_id, q.k, d.id, d.project_id, d.title, d.abstract, d.country, d.year,
             {_SQL_DISTANCE[metric]} AS distance
      FROM {queries} q CROSS JOIN vd d {where}) s)
  WHERE rank <= k"""


def vector_knn_sql(metric: str) -> str:
    return f"""
WITH {_SQL_VALID}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, project_id, distance,
       round_even(1 - distance, 6) AS similarity
FROM ({_sql_knn(metric, False)})
"""


VECTOR_KNN_COSINE_SQL = vector_knn_sql("cosine")
VECTOR_KNN_L2_SQL = vector_knn_sql("l2")
VECTOR_KNN_DOT_SQL = vector_knn_sql("dot")

FILTERED_VECTOR_SEARCH_SQL = f"""
WITH {_SQL_VALID}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, project_id, title, abstract, country, year,
       round_even(1 - distance, 6) AS similarity
FROM ({_sql_knn('cosine', True)})
"""


def _sql_bm25(queries: str) -> str:
    doc_tokens = SQL_TOKENS.format(text="coalesce(title, '') || ' ' || coalesce(abstract, '')")
    q_tokens = SQL_TOKENS.format(text="q")
    return f"""
  SELECT * FROM (
    SELECT sc.query_id, sc.id, d.project_id, sc.score, q.k,
           row_number() OVER (PARTITION BY sc.query_id ORDER BY sc.score DESC, sc.id) AS rank
    FROM (
      SELECT qt.query_id, p.id,
             sum(ln(1 + (st.n - f.df + 0.5) / (f.df + 0.5)) * p.tf * 2.2
                 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl))) AS score
      FROM (SELECT DISTINCT query_id, unnest({q_tokens}) AS term FROM {queries}) qt
      JOIN (SELECT id, term, count(*) AS tf, any_value(dl) AS dl
            FROM (SELECT id, len(terms) AS dl, unnest(terms) AS term
                  FROM (SELECT id, {doc_tokens} AS terms FROM indexed_docs))
            GROUP BY id, term) p ON p.term = qt.term
      JOIN (SELECT term, count(DISTINCT id) AS df
            FROM (SELECT id, unnest({doc_tokens}) AS term FROM indexed_docs) GROUP BY term) f
        ON f.term = qt.term
      CROSS JOIN (SELECT count(*) AS n, avg(len({doc_tokens})) AS avgdl FROM indexed_docs) st
      GROUP BY qt.query_id, p.id) sc
    JOIN {queries} q ON q.query_id = sc.query_id
    JOIN indexed_docs d ON d.id = sc.id
    WHERE sc.score > 0 AND {_SQL_FILTER})
  WHERE rank <= k"""


KEYWORD_SEARCH_BM25_SQL = f"""
WITH {_SQL_VALID}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, project_id, score FROM ({_sql_bm25('vqk')})
"""

_SQL_HYBRID = f"""
vec AS ({_sql_knn('cosine', True)}),
kw AS ({_sql_bm25('(SELECT * FROM vq WHERE NOT vector_only)')}),
fused AS (
  SELECT query_id, id, sum(1.0 / ({RRF_OFFSET} + rank)) AS fused, max(similarity) AS similarity
  FROM (SELECT query_id, id, rank, round_even(1 - distance, 6) AS similarity FROM vec
        UNION ALL SELECT query_id, id, rank, NULL FROM kw)
  GROUP BY query_id, id),
hyb AS (
  SELECT f.query_id, CAST(f.rank AS INTEGER) AS rank, d.id, d.project_id, d.title, d.abstract,
         d.country, d.year, f.similarity, f.fused
  FROM (SELECT fused.*, vq.k,
               row_number() OVER (PARTITION BY fused.query_id ORDER BY fused DESC, id) AS rank
        FROM fused JOIN vq ON vq.query_id = fused.query_id) f
  JOIN indexed_docs d ON d.id = f.id
  WHERE f.rank <= f.k)"""

HYBRID_SEARCH_SQL = f"WITH {_SQL_VALID}, {_SQL_HYBRID} SELECT * FROM hyb"


def _hits_with_catalogue_sql() -> str:
    from grantlake.plans.gold import GOLD_CTES
    return f"""
WITH {GOLD_CTES}, {_SQL_VALID}, {_SQL_HYBRID},
progs AS (SELECT b.projectID, list_sort(list(DISTINCT g.program_code)) AS programs
          FROM bridge_program b JOIN dim_program g ON g.program_id = b.program_id
          GROUP BY b.projectID),
ctry AS (SELECT f.projectID, list_sort(list(DISTINCT o.country)) AS countries
         FROM ff f JOIN dorg o ON o.org_sk = f.org_sk WHERE o.country IS NOT NULL
         GROUP BY f.projectID)
SELECT h.*, coalesce(p.programs, CAST([] AS VARCHAR[])) AS programs,
       coalesce(c.countries, CAST([] AS VARCHAR[])) AS countries
FROM hyb h LEFT JOIN progs p ON p.projectID = h.id LEFT JOIN ctry c ON c.projectID = h.id
"""


SEARCH_HITS_WITH_CATALOGUE_SQL = _hits_with_catalogue_sql()

FACET_COUNTS_SQL = """
SELECT facet, value, count(*) AS count FROM (
  SELECT 'country' AS facet, country AS value FROM indexed_docs
  UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM indexed_docs)
WHERE value IS NOT NULL GROUP BY facet, value
"""
