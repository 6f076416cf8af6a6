"""Unsupervised learning: k-means clustering, topic modeling and frequent itemset mining."""

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import CountVectorizerModel, MinMaxScaler, StopWordsRemover
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import array_literal
from pricewright.ml.encoder import FEATURES_COLUMN, stored_entries
from pricewright.ml.regressors import MODEL_SEED
from pricewright.ml.topics import fit_topics, infer_topic_distributions
from pricewright.ml.training import prepare_training_data
from pricewright.session import checkpoint

TOPIC_LABEL_TERMS = 6
# Dirichlet priors just above 1 allow sparse document-topic and topic-term distributions.
TOPIC_CONCENTRATION = 1.05
# Spark ML's LDA shuffles a graph of all documents per iteration, so it only scales to this many.
MAX_GRAPH_TEXTS = 500_000


def cluster(encoded_df: DataFrame, k: int) -> DataFrame:
    """Run k-means on min-max scaled features and add ``cluster_no`` and ``squared_distance``.

    Distance is measured to the mean of the rows assigned to the cluster, which the model's final
    centroid only approximates if k-means has not converged.
    """
    scaler = MinMaxScaler(inputCol=FEATURES_COLUMN, outputCol="point").fit(encoded_df)
    scaled_df = scaler.transform(encoded_df)
    # The row solver suits sparse vectors, and only it handles fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster_no",
        k=k,
        seed=MODEL_SEED,
        maxIter=100,
        tol=5e-3,
        solver="row",
    )
    clustered_df = kmeans.fit(scaled_df).transform(scaled_df)
    cluster_means = dict(
        clustered_df.groupBy("cluster_no")
        .agg(Summarizer.mean(F.col("point")))
        .collect()
    )
    centroids = [
        cluster_means[i].toArray().tolist() if i in cluster_means else []
        for i in range(k)
    ]
    centroid = array_literal(centroids, "array<double>")[F.col("cluster_no")]
    squared_norms = array_literal(
        [sum(x * x for x in values) for values in centroids], "double"
    )
    # Start from the centroid's squared norm so that only a vector's stored entries need be read.
    distance = F.aggregate(
        stored_entries(F.col("point")),
        squared_norms[F.col("cluster_no")],
        lambda acc, entry: acc
        + entry["value"] * (entry["value"] - 2 * centroid[entry["slot"]]),
    )
    return clustered_df.withColumn(
        "squared_distance", F.greatest(distance, F.lit(0.0))
    ).drop("point")


def compute_topic_distributions(
    df: DataFrame,
    key: str,
    terms: Column,
    num_topics: int,
    buckets: int = 2**18,
    max_doc_fraction: float = 0.5,
    passes: int = 40,
) -> DataFrame:
    """Fit an LDA topic model and return ``key, topic_no, topic_terms, weight``.

    ``terms`` must be lowercase. They are hashed into ``buckets``, which bounds the model size
    without dropping rare terms, and each of the ``passes`` reads every document. Only stop words
    are removed: the English ones, and terms in more than ``max_doc_fraction`` of the documents.

    Every document gets one weight per topic, and its weights sum to 1. A document with no terms
    gets uniform weights. ``topic_terms`` labels a topic with its most likely terms.
    """

    def hash_term(term: Column) -> Column:
        return F.pmod(F.xxhash64(term), buckets).cast("string")

    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    docs_df = checkpoint(
        remover.transform(df.select(key, terms.alias("words"))).drop("words")
    )
    docs_by_term = docs_df.select(
        F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    buckets_df = (
        docs_by_term.count()
        .groupBy(hash_term(F.col("term")).alias("bucket"))
        .agg(F.max(F.struct("count", "term")).alias("commonest"))
    )
    num_docs = docs_df.count()
    buckets_df = buckets_df.filter(
        F.col("commonest.count") <= max(2, max_doc_fraction * num_docs)
    )
    distribution = F.array_repeat(F.lit(1 / num_topics), num_topics)
    labels = [""] * num_topics
    if vocabulary := sorted(buckets_df.select("bucket", "commonest.term").collect()):
        vectorizer = CountVectorizerModel.from_vocabulary(
            [row.bucket for row in vocabulary], "terms", FEATURES_COLUMN
        )
        hashed_df = docs_df.withColumn("terms", F.transform("terms", hash_term))
        counts_df = prepare_training_data(hashed_df, vectorizer, key)
        if num_docs > MAX_GRAPH_TEXTS:
            topic_term_counts = fit_topics(
                counts_df,
                len(vocabulary),
                num_topics,
                passes,
                TOPIC_CONCENTRATION,
                MODEL_SEED,
            )
            top_terms = enumerate(
                (-topic_term_counts).argsort(kind="stable")[:, :TOPIC_LABEL_TERMS]
            )
            docs_df = infer_topic_distributions(
                counts_df, key, topic_term_counts, TOPIC_CONCENTRATION
            )
        else:
            lda = LDA(
                k=num_topics,
                seed=MODEL_SEED,
                optimizer="em",
                maxIter=passes,
                docConcentration=[TOPIC_CONCENTRATION],
                topicConcentration=TOPIC_CONCENTRATION,
            ).fit(counts_df)
            top_terms = (
                lda.describeTopics(TOPIC_LABEL_TERMS).drop("termWeights").collect()
            )
            docs_df = lda.transform(counts_df).withColumn(
                "mix", vector_to_array("topicDistribution")
            )
        for topic, term_indices in top_terms:
            labels[topic] = " ".join(vocabulary[i].term for i in term_indices)
        distribution = F.when(F.array_max("mix") > 0, F.col("mix")).otherwise(
            distribution
        )
    return docs_df.select(
        key, F.posexplode(distribution).alias("topic_no", "weight")
    ).select(
        key,
        "topic_no",
        array_literal(labels)[F.col("topic_no")].alias("topic_terms"),
        "weight",
    )


def find_frequent_itemsets(
    df: DataFrame, items: Column, min_rows: int, min_percent: int
) -> DataFrame:
    """Return itemsets that meet the minimum support: sorted ``items`` and an exact ``rows`` count.

    A row's items must be distinct. FP-growth merges common prefixes in each task before shuffling,
    and never enumerates the subsets of a row.
    """
    baskets_df = checkpoint(df.select(items.alias("items")))
    num_baskets = baskets_df.count()
    min_count = max(min_rows, -(-num_baskets * min_percent // 100), 1)
    # Spark takes a fraction and rounds the count up; subtracting half a row keeps that count exact.
    min_support = min(1.0, (min_count - 0.5) / max(num_baskets, 1))
    itemsets_df = (
        FPGrowth(minSupport=min_support)
        .fit(baskets_df)
        .freqItemsets.filter(F.col("freq") >= min_count)
    )
    return itemsets_df.select(
        F.sort_array("items").alias("items"), F.col("freq").alias("rows")
    )
