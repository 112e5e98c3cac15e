"""Queries over incoming postings: gates, scores, tags, salaries and exact dedup.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import company_key, keep_flagged
from hirelake.operators import dedup, enrich, evidence, gates, market, relevance, salary, skill_discovery, tagging
from hirelake.sources.tables import latest_time, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose title, company and link are all non-empty."""
    return gates.filter_valid(_t(spark, folder, "postings")).select("seq")


def filter_remote(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that present themselves as remote work."""
    return gates.filter_remote(_t(spark, folder, "postings")).select("seq")


def score_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Relevance score (0..100) of every posting against the skill taxonomy."""
    return relevance.score_relevance(_t(spark, folder, "postings"), _t(spark, folder, "skill_terms"))


def tag_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Five strongest taxonomy skills of every posting."""
    return relevance.tag_skills(_t(spark, folder, "postings"), _t(spark, folder, "skill_terms"))


def discover_skill_terms(spark: SparkSession, folder: str, min_texts: int = 20) -> DataFrame:
    """Phrases of job descriptions that go with a skill but are missing from the taxonomy."""
    tax = relevance.load_taxonomy(_t(spark, folder, "skill_terms"))
    return skill_discovery.discover_skill_terms(_t(spark, folder, "postings"), tax, min_texts)


def filter_relevant(spark: SparkSession, folder: str, title_blacklist: Sequence[str] = (),
                    excluded_companies: Sequence[str] = (), min_score: float = gates.DEFAULT_MIN_SCORE) -> DataFrame:
    """Postings with no blacklisted title word, no excluded company and a high enough relevance score."""
    tax = relevance.load_taxonomy(_t(spark, folder, "skill_terms"))
    p = _t(spark, folder, "postings").select("seq", "title", "company", "description")
    scored = relevance.add_relevance(p, tax, skills_col=None)
    relevant = gates.relevant_predicate(F.col("relevance_score"), title_blacklist, excluded_companies, min_score)
    return keep_flagged(scored, relevant, ["seq", "relevance_score"])


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Postings dated within the lookback window (30 days on an empty store, else 7)."""
    as_of = latest_time(spark, folder)
    return gates.filter_lookback(_t(spark, folder, "postings"), _t(spark, folder, "jobs"), as_of)


def fingerprint_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Identity key of every posting."""
    return dedup.fingerprint_postings(_t(spark, folder, "postings"))


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest posting and copy count per fingerprint."""
    return dedup.first_per_fingerprint(_t(spark, folder, "postings")).select("fingerprint", "seq", "copies")


def drop_known(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose fingerprint is not already a stored job."""
    fp = dedup.fingerprint_postings(_t(spark, folder, "postings"))
    return dedup.drop_known(fp, _t(spark, folder, "jobs")).select("seq", "fingerprint")


def tag_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities named by each posting, aliases merged, in vocabulary order."""
    return tagging.tag_cities(_t(spark, folder, "postings"), _t(spark, folder, "city_terms"))


def classify_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Multinational and product-company flags of each posting's company."""
    return tagging.classify_companies(_t(spark, folder, "postings"), _t(spark, folder, "company_kinds"))


def extract_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Pay range written in each posting's description."""
    return salary.extract_salaries(_t(spark, folder, "postings"))


def normalize_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Salary field converted to annual lakhs with a display label."""
    return salary.normalize_salaries(_t(spark, folder, "postings"))


def estimate_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated pay band from seniority, region and company kind."""
    return salary.estimate_salaries(_t(spark, folder, "postings"), _t(spark, folder, "company_kinds"))


def resolve_salaries(spark: SparkSession, folder: str, web_research: bool = False) -> DataFrame:
    """Chosen salary and winning tier of every posting; with web_research, search results come before the estimate."""
    found = None
    if web_research:
        found = evidence.salary_evidence(_t(spark, folder, "snippets"))
    return salary.resolve_salaries(_t(spark, folder, "postings"), _t(spark, folder, "company_kinds"), found)


def enrich_postings(spark: SparkSession, folder: str, as_of: Column | None = None) -> DataFrame:
    """Stored-job rows for every posting, created at as_of (default: the end of the recorded data)."""
    vocab = enrich.load_vocabularies(
        _t(spark, folder, "skill_terms"), _t(spark, folder, "city_terms"), _t(spark, folder, "company_kinds")
    )
    return enrich.enrich_postings(_t(spark, folder, "postings"), vocab, latest_time(spark, folder) if as_of is None else as_of)


TOP_COMPANIES = 20


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 employers with the most postings by normalised name, with their share."""
    from pyspark.sql.window import Window

    p = _t(spark, folder, "postings").select(company_key("company").alias("company_key"))
    p = p.where(F.col("company_key") != "")
    counts = p.groupBy("company_key").agg(F.count(F.lit(1)).alias("postings"))
    total = p.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("postings"), F.asc("company_key")).limit(TOP_COMPANIES)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("company_key"))).cast("int")
    )
    return ranked.select("rank", "company_key", "postings", (F.col("postings") / total).alias("share"))


def duplicate_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: postings, distinct fingerprints, repeats of stored jobs and of earlier postings."""
    p = dedup.add_fingerprint(_t(spark, folder, "postings").select("seq", "source", "title", "company", "apply_link"))
    p = p.select("seq", "source", "fingerprint")
    first = p.groupBy("fingerprint").agg(F.min("seq").alias("__first"))
    known = _t(spark, folder, "jobs").select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
    known = known.withColumn("__known", F.lit(True))
    j = p.join(first, on="fingerprint", how="left").join(known, on="fingerprint", how="left")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("fingerprint").alias("distinct_fingerprints"),
        F.count_if(F.coalesce("__known", F.lit(False))).alias("known"),
        F.count_if(F.col("seq") != F.col("__first")).alias("repeats"),
    )


def salary_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and title: the first top-five search snippet stating a pay range."""
    return evidence.salary_evidence(_t(spark, folder, "snippets"))


def office_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: cities named in its top-five office search snippets."""
    vocab = tagging.load_cities(_t(spark, folder, "city_terms"))
    return evidence.office_evidence(_t(spark, folder, "snippets"), vocab)


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of feeds: the roles both carry and which feed had them first."""
    return market.feed_overlap(_t(spark, folder, "postings"))


def calibrate_pay_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Stated against estimated pay per seniority and region."""
    return market.calibrate_pay_bands(_t(spark, folder, "postings"), tagging.load_company_kinds(_t(spark, folder, "company_kinds")))
