"""License detection by matching digests of normalized text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.columns import column, utf8
from starforge.llm.license_catalog import LICENSE_DIGESTS, iter_license_texts
from starforge.sources.scratch import materialize
from starforge.sources.tables import create_small_df

MAX_BROADCAST_DIGESTS = 1_000_000

# Equivalent spellings, based on the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
# Phrases that precede and follow the copyright holder's name in standard clauses.
HOLDER_DELIMITERS = {
    "in no event shall": "be liable",
    "neither the name of": "nor the names of",
    "software is provided by": "as is",
}
MAX_HOLDER_WORDS = 12

# These patterns expect lowercase text. Lines may start with comment markers.
LINE_PREFIX = r"\n[^\p{L}\p{N}\n(©]*+"
COPYRIGHT_LINE = (
    LINE_PREFIX
    + r"(?:copyright *+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+(?:\d{4}|copyright))[^\n]*+"
)
LIST_NUMBER = LINE_PREFIX + r"\(?(?:\d{1,2}|[a-z])[.)](?= +\S)"
PARAGRAPH_BREAK = r"\n[ \n]*\n"


def default_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog: texts for short licenses and notices, digests for long ones."""
    text_rows = [(spdx_id, text, None) for spdx_id, text in iter_license_texts()]
    digest_rows = [
        (spdx_id, None, digest) for digest, spdx_id in LICENSE_DIGESTS.items()
    ]
    return create_small_df(
        spark, text_rows + digest_rows, "license_id string, text string, digest string"
    )


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read a catalog from a directory containing one ``<license_id>.txt`` file per license."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files_df = spark.read.text(catalog_dir, wholetext=True)
    return files_df.select(license_id.alias("license_id"), F.col("value").alias("text"))


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return a compact catalog of distinct ``license_id`` and ``digest`` pairs.

    Each input entry has either a ``text`` or a ``digest`` precomputed by this function.
    """
    text, digest = (
        column(name) if name in catalog.columns else F.lit(None)
        for name in ("text", "digest")
    )
    provided_digest = F.when(text.isNull(), digest).cast("string")
    computed_digest = F.when(F.col("part") != "", _digest(F.col("part")))
    return (
        catalog.select("license_id", provided_digest.alias("given"), text.alias("text"))
        .select("license_id", "given", _normalize_lines("text").alias("lines"))
        .select(
            "license_id",
            "given",
            _normalize_spelling(_join_lines(F.col("lines"))).alias("part"),
        )
        .select("license_id", F.coalesce("given", computed_digest).alias("digest"))
        .dropna()
        .distinct()
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalog.

    Both sides are normalized and joined on their SHA-256 digests. Normalization standardizes case,
    whitespace and spelling, and removes punctuation, list numbers, copyright lines and holder names
    in standard clauses. A license with any other change, or a sentence that only mentions one, does
    not match. ``catalog`` has ``license_id`` and either ``text`` or ``digest``. It is broadcast if
    it has at most ``MAX_BROADCAST_DIGESTS`` distinct entries, and shuffled otherwise.

    Returns one row per input row with only ``doc_id``, ``licenses`` (sorted IDs, including all
    entries that share a matching digest), ``n_matches`` (distinct matching parts) and
    ``is_license`` (whether the full text matches). On a full-text match, ``licenses`` ignores
    paragraph and line matches.

    Null texts and texts without letters or digits never match on either side, nor do catalog
    entries without an ID. Texts are never truncated. Rows with null or duplicate IDs each get
    their own result. An empty catalog produces no matches.
    """
    catalog = default_catalog(docs.sparkSession) if catalog is None else catalog
    digests_df = materialize(catalog_digests(catalog))
    if digests_df.count() <= MAX_BROADCAST_DIGESTS:
        digests_df = F.broadcast(digests_df)

    text_hash = F.xxhash64(utf8(text_col)).alias("text_hash")
    doc_key = F.struct(column(id_col).alias("doc_id"), text_hash).alias("identity")
    paragraphs = F.transform(F.split("lines", PARAGRAPH_BREAK), _join_lines)
    lines = F.transform(F.split("lines", "\n"), lambda line: F.trim(line))
    parts = F.array_distinct(F.concat(F.array("whole"), paragraphs, lines))
    # Spelling variants are rare, so check each text once to skip the per-part replacements.
    has_variants = F.col("whole").rlike(
        f"(?=[{''.join(SPELLING_VARIANTS)}])(?:{'|'.join(SPELLING_VARIANTS)})"
    )
    for prefix in HOLDER_DELIMITERS:
        has_variants |= F.col("whole").contains(prefix)
    is_full_text = F.col("place") == 0
    full_text_licenses = F.when(
        F.bool_or(is_full_text),
        F.collect_set(F.when(is_full_text, F.col("license_id"))),
    )
    normalized_part = F.when(
        F.col("varies"), _normalize_spelling(F.col("part"))
    ).otherwise(F.col("part"))
    matches_df = (
        docs.select(doc_key, _normalize_lines(text_col).alias("lines"))
        .withColumn("whole", _join_lines(F.col("lines")))
        .select("identity", has_variants.alias("varies"), parts.alias("parts"))
        .select(
            "identity", "varies", F.posexplode_outer("parts").alias("place", "part")
        )
        .select("identity", "place", _digest(normalized_part))
        .join(digests_df, "digest")
        .groupBy("identity")
        .agg(
            F.sort_array(
                full_text_licenses.otherwise(F.collect_set("license_id"))
            ).alias("licenses"),
            F.size(F.collect_set("digest")).cast("bigint").alias("n_matches"),
            F.bool_or(is_full_text).alias("is_license"),
        )
    )
    return (
        docs.select(doc_key)
        .join(matches_df, "identity", "left")
        .select(
            "identity.doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
            F.coalesce("is_license", F.lit(False)).alias("is_license"),
        )
    )


def _normalize_lines(text_col: str) -> Column:
    """Normalize text to lines of lowercase words separated by single spaces."""
    text = F.concat(F.lit("\n"), F.lower(utf8(text_col).cast("string")))
    text = F.regexp_replace(text, rf"(?=\n)(?:{COPYRIGHT_LINE}|{LIST_NUMBER})", "\n ")
    text = F.replace(text, F.lit("&"), F.lit(" and "))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _join_lines(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r" ?\n[ \n]*+", " "))


def _normalize_spelling(text: Column) -> Column:
    for variant, standard in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    for prefix, suffix in HOLDER_DELIMITERS.items():
        holder_pattern = rf"{prefix}(?: \S++){{1,{MAX_HOLDER_WORDS}}}? {suffix}"
        text = F.regexp_replace(text, holder_pattern, f"{prefix} {suffix}")
    return text


def _digest(normalized_text: Column) -> Column:
    # Non-nullable, so Spark does not infer a null filter on the join key and hash the text twice.
    return F.coalesce(F.sha2(normalized_text, 256), F.lit("")).alias("digest")
