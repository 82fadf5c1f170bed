"""Jobs that apply the corpus operators to the tables in a data directory, using production settings.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`, `toxic`),
`benchmark` (`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`, `label`), each as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    decontamination,
    language,
    merkle,
    mixing,
    negatives,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from marketlake.llm.learning import in_fold
from marketlake.llm.tokenizing import resolve_tokenizer_path
from marketlake.operators.ordered import rank_within_group
from marketlake.session import new_temp_path, configure_session

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2_048
SEQUENCE_TOKENS = 4_096
SEPARATOR_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.3
SEVERITY_GRADES = 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base-rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a severity model (clean, mild, moderate, severe) from the `toxic` flags in the labels table."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"),
        labels,
        split_flags_into=SEVERITY_GRADES,
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's expected severity from 0 to 3, and flag the toxic ones."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
    )


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix that assigns SOURCE_WEIGHTS round-robin to the sources, sorted by name with nulls last."""
    sources = rank_within_group(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("position") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(
        docs, sources.select("source", weight.alias("weight")), MIX_SETTINGS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size, and report the number of words sampled from each document."""
    return mixing.count_sampled_words(
        plan_weighted_mix(read_table(spark, data_dir, "documents"))
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = language.train_language_model(
        docs, docs.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    )
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def store_token_ids(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to the shared temp directory, and list their rows with a checksum for each."""
    spark = docs.sparkSession
    path = output_dir or new_temp_path(spark, "tokens")
    token_files.write_token_files(
        docs,
        path,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        token_files.ids_crc32(F.col("ids")).alias("ids_crc32"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents into ORC files, and read back each document's offset, length and checksum."""
    return store_token_ids(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents that exceed the model's context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table as question-answer pairs."""
    return decontamination.build_completion_items(
        read_table(spark, data_dir, "benchmark")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark items."""
    leaks_df = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    score = F.coalesce(F.array_max("leaks.score"), F.lit(0.0))
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        score.alias("score"),
        "leaks",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 token ids as possible."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer_file, SEPARATOR_TOKEN_ID, SEQUENCE_TOKENS
    )


def list_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, and list each piece's location with a checksum of the token ids stored there."""
    pieces = packing.explode_pieces(pack_sequences(spark, data_dir, tokenizer_dir))
    checksum = packing.packed_crc32(F.col("ids"), F.col("length")).alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def list_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's leaf hash and inclusion proof, along with the corpus's Merkle root."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents")).proofs()


def mine_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets from all embeddings, using those whose id is a multiple of `anchor_every` as anchors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return negatives.mine_hard_negatives(
        vectors, vectors.filter(F.col("vec_id") % anchor_every == 0)
    )


JOBS = (
    scan_secrets,
    classify_quality,
    grade_toxicity,
    identify_languages,
    group_near_duplicates,
    find_benchmark_leaks,
    find_nearest_neighbours,
    mix_sources,
    count_document_tokens,
    export_token_ids,
    pack_sequences,
    list_packed_pieces,
    list_manifest,
    mine_negatives,
)
