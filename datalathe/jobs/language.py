"""Text processing and embedding jobs."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, struct

from datalathe.jobs.output import Output, Report, collect_first_row, collect_rows
from datalathe.operators import tokens
from datalathe.operators.annotation import annotated_tokens
from datalathe.operators.evaluation import accuracy, precision_recall_accuracy
from datalathe.operators.neighbor_graph import build_neighbor_graph
from datalathe.operators.sentiment import lexicon_scores
from datalathe.operators.term_weights import TermWeighting
from datalathe.operators.text_models import TextClassifier
from datalathe.operators.text_vectors import mean_word_vectors
from datalathe.operators.topics import discover_topics, factor_topics, heaviest_terms
from datalathe.operators.vector_index import VectorIndex
from datalathe.plans import embeddings, texts
from datalathe.sources.tables import read_records, read_table


def annotate_phrases(
    spark: SparkSession, out: Output, *, phrases: str, vocabulary: str
) -> Report:
    """Write the phrases' tokens, entities and lexicon sentiment, and report the lexicon's accuracy on 'dev'."""
    phrases_df = read_table(spark, phrases, "review_phrases")
    vocab_df = read_table(spark, vocabulary, "vocabulary")
    out.table(
        "tokens", tokens.token_attributes(phrases_df, "phrase_id", "phrase", vocab_df)
    )
    out.table(
        "entities", tokens.entity_spans(phrases_df, "phrase_id", "phrase", vocab_df)
    )
    out.table(
        "sentiment", lexicon_scores(phrases_df, ["phrase_id"], "phrase", vocab_df)
    )
    return collect_first_row(texts.lexicon_accuracy(phrases_df, vocab_df))


def annotate_grammar(spark: SparkSession, out: Output, *, sentences: str) -> Report:
    """Train on a Parquet corpus's annotated 'train' split, annotate all sentences, and report accuracy on 'dev'."""
    corpus_df = read_table(spark, sentences, "corpus_sentences")
    label_cols = ["lemma", "pos", "dependency"]
    ground_truth_df = annotated_tokens(
        texts.treebank_split(corpus_df, "dev"), "sentence_id"
    )
    ground_truth_df = ground_truth_df.select(
        "sentence_id", "token_no", struct(*label_cols).alias("truth")
    )
    joined_df = out.table("tokens", texts.annotate_sentences(corpus_df)).join(
        ground_truth_df, ["sentence_id", "token_no"]
    )
    return collect_first_row(
        joined_df.agg(
            *(accuracy(name, col("truth")[name]).alias(name) for name in label_cols)
        )
    )


def extract_phrases(spark: SparkSession, out: Output, *, sentences: str) -> Report:
    """Train a parser on a Parquet corpus's 'train' split, write all phrases, and report their F1 on 'dev'."""
    corpus_df = read_table(spark, sentences, "corpus_sentences")
    phrases_df = out.table("phrases", texts.parse_sentences(corpus_df))
    return {
        "held_out": collect_rows(
            texts.phrase_quality(phrases_df, corpus_df).orderBy("phrase_type")
        )
    }


def prepare_sequences(
    spark: SparkSession,
    out: Output,
    *,
    phrases: str,
    vocabulary: str,
    max_length: int = texts.MAX_SEQUENCE_LENGTH,
    batch_size: int = texts.BATCH_SIZE,
    dimensions: int = embeddings.WORD_DIMENSIONS,
) -> Report:
    """Write the inputs for a sequence model: padded batches of token ids and an embedding matrix."""
    phrases_df = read_table(spark, phrases, "review_phrases")
    vocab_df = read_table(spark, vocabulary, "vocabulary")
    sequences_df = out.table(
        "sequences",
        texts.padded_sequences(phrases_df, vocab_df, max_length, batch_size),
    )
    embeddings_df = out.table(
        "embedding_matrix", tokens.embedding_matrix(vocab_df, dimensions)
    )
    return {
        "sequences": sequences_df.count(),
        "embeddings": dict(sorted(embeddings_df.groupBy("origin").count().collect())),
    }


def train_sentiment(spark: SparkSession, out: Output, *, phrases: str) -> Report:
    """Tune a sentiment classifier, log each trial's loss and accuracy, and save the best model with its tokenizer."""
    best_model, trials = texts.tune_sentiment(
        read_table(spark, phrases, "review_phrases")
    )
    best_model.save(out.path("model"))
    trial_log = [trial.asDict() for trial in trials]
    out.json("trials", trial_log)
    return {"trials": trial_log}


def score_sentiment(
    spark: SparkSession, out: Output, *, phrases: str, model: str
) -> Report:
    """Rank phrases (phrase_id, phrase) by a saved classifier's positive-class probability."""
    phrases_df = read_records(spark, phrases, "phrase_id BIGINT, phrase STRING")
    ranked_df = out.table(
        "ranking",
        texts.rank_by_positivity(phrases_df, TextClassifier.load(spark, model)),
    )
    return collect_first_row(
        ranked_df.selectExpr("count(*) AS phrases", "count_if(is_positive) AS positive")
    )


def screen_toxicity(
    spark: SparkSession, out: Output, *, documents: str, labels: str
) -> Report:
    """Score all documents for toxicity, and compare the model with a majority-class baseline on the test split."""
    inputs = read_table(spark, documents, "documents"), read_table(
        spark, labels, "labels"
    )
    scored_df = out.table("documents", texts.screen_documents(*inputs))
    test_df = scored_df.filter("split_name = 'test'")
    train_df = scored_df.filter("split_name = 'train'")
    majority_label = lit(int((train_df.agg(avg("toxic")).first()[0] or 0) > 0.5))
    source_stats_df = scored_df.groupBy("source").agg(
        F.count("*").alias("documents"), avg("predicted").alias("toxic_share")
    )
    return {
        "model": collect_first_row(
            precision_recall_accuracy(test_df, "toxic", "predicted")
        ),
        "commoner_label": collect_first_row(
            precision_recall_accuracy(test_df, "toxic", majority_label)
        ),
        "most_toxic_sources": collect_rows(
            out.table("sources", source_stats_df)
            .orderBy(desc("toxic_share"))
            .limit(100)
        ),
    }


def find_topics(
    spark: SparkSession,
    out: Output,
    *,
    documents: str,
    topics: int = 10,
    min_share: float = 0.005,
) -> Report:
    """Write document-topic and topic-word distributions, using ``min_share`` as the minimum document frequency."""
    topic_model = discover_topics(
        read_table(spark, documents, "documents"), "doc_id", "text", topics, min_share
    )
    out.table("topic_words", topic_model.word_probabilities)
    doc_topics_df = out.table("documents", topic_model.documents)
    return {
        "topics": collect_rows(
            doc_topics_df.groupBy("main_topic", "top_words")
            .count()
            .orderBy("main_topic")
        )
    }


def weigh_terms(
    spark: SparkSession, out: Output, *, documents: str, counts: str = ""
) -> Report:
    """Write the documents' TF-IDF weights, using their own term counts or the ``counts`` saved by an earlier run."""
    documents_df = read_table(spark, documents, "documents")
    tfidf = (
        TermWeighting.load(spark, counts)
        if counts
        else TermWeighting.fit(documents_df, "text")
    )
    tfidf.save(out.path("counts.parquet"))
    weights_df = out.table("weights", tfidf.weigh(documents_df, "doc_id", "text"))
    return collect_first_row(
        weights_df.selectExpr(
            "count_if(term_rank = 1) AS documents", "count(*) AS weights"
        )
    )


def factorise_topics(
    spark: SparkSession, out: Output, *, documents: str, topics: int = 10
) -> Report:
    """Write the topic weights of every document and term, and report each topic's top terms and the loss."""
    factors = factor_topics(
        read_table(spark, documents, "documents"), "doc_id", "text", topics
    )
    out.table("documents", factors.rows.toDF("doc_id", "topic_weights"))
    out.table("terms", factors.columns.toDF("term", "topic_weights"))
    top_terms = collect_rows(
        out.table("heaviest_terms", heaviest_terms(factors)).orderBy("rank")
    )
    terms_by_topic = [
        [row["term"] for row in top_terms if row["topic"] == topic]
        for topic in range(topics)
    ]
    return {
        "topics": terms_by_topic,
        "losses": factors.losses,
        "converged": factors.converged,
    }


def explore_words(
    spark: SparkSession,
    out: Output,
    *,
    vocabulary: str,
    seeds: Sequence[str] = (),
    positive: Sequence[str] = (),
    negative: Sequence[str] = (),
    dimensions: int = embeddings.WORD_DIMENSIONS,
) -> Report:
    """Find the words closest to each of the ``seeds``, and to the ``positive`` words minus the ``negative`` ones."""
    vocab_df = read_table(spark, vocabulary, "vocabulary")
    queries = [embeddings.WordSum([seed]) for seed in seeds] + [
        embeddings.WordSum(positive, negative)
    ]
    out.table("seed_vectors", embeddings.vector_dimensions(vocab_df, seeds))
    neighbors_df = out.table(
        "closest", embeddings.closest_words(vocab_df, queries, dimensions=dimensions)
    )
    return {
        "best": collect_rows(
            neighbors_df.filter("rank = 1").drop("rank").orderBy("question")
        )
    }


def link_neighbors(
    spark: SparkSession,
    out: Output,
    *,
    vectors: str,
    dimensions: int = embeddings.ITEM_DIMENSIONS,
    count: int = embeddings.NEIGHBORS,
    recall: float = 0.9,
) -> Report:
    """Build an approximate k-NN graph from a Parquet table (vec_id, embedding), targeting the given recall."""
    vectors_df = embeddings.usable_vectors(
        read_table(spark, vectors, "embeddings"), "vec_id", dimensions
    )
    neighbors_df, round_stats = build_neighbor_graph(vectors_df, count, recall)
    return {
        "links": out.table("neighbors", neighbors_df).count(),
        "rounds": [stats._asdict() for stats in round_stats],
    }


def build_index(
    spark: SparkSession,
    out: Output,
    *,
    items: str,
    vocabulary: str = "",
    dimensions: int = embeddings.WORD_DIMENSIONS,
    count: int = embeddings.NEIGHBORS,
    recall: float = embeddings.SEARCH_RECALL,
) -> Report:
    """Save an index of vectors (vec_id, embedding), or of phrases (phrase_id, phrase) if a ``vocabulary`` is given."""
    index = VectorIndex.build(
        _load_phrase_vectors(spark, items, vocabulary, dimensions),
        out.path("index"),
        count,
        recall,
    )
    return asdict(index.settings)


def search_index(
    spark: SparkSession, out: Output, *, index: str, items: str, vocabulary: str = ""
) -> Report:
    """Query an index saved by build-index with vectors or phrases, and measure recall on a sample of the queries."""
    vector_index = VectorIndex.load(spark, index)
    queries_df = out.table(
        "queries",
        _load_phrase_vectors(spark, items, vocabulary, len(vector_index.hash.origin)),
    )
    neighbor_count = out.table("neighbors", vector_index.search(queries_df)).count()
    return {
        "links": neighbor_count,
        "recall": vector_index.measure_recall(queries_df) if neighbor_count else None,
    }


def _load_phrase_vectors(
    spark: SparkSession, items: str, vocabulary: str, dimensions: int
) -> DataFrame:
    if not vocabulary:
        return embeddings.usable_vectors(
            read_table(spark, items, "embeddings"), "vec_id", dimensions
        )
    phrases_df = read_records(spark, items, "phrase_id BIGINT, phrase STRING")
    return mean_word_vectors(
        phrases_df,
        "phrase_id",
        "phrase",
        read_table(spark, vocabulary, "vocabulary"),
        dimensions,
    )
