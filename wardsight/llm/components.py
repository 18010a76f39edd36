"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from wardsight.llm.documents import row_count, settle
from wardsight.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``vertex`` in the edge list (``a``, ``b``) a ``label`` that identifies its component.

    Self-loops are ignored. Each round contracts every vertex into the lowest-ranked of itself and its
    neighbours, so even a long chain converges in a logarithmic number of rounds. Representatives are
    chosen by aggregation and edges are relabelled with a salted join; adjacency lists are never collected.
    """
    contractions = []
    edges = edges.select("a", "b").filter("a <> b")
    while not contractions or not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (vertex, option)"
        )

        # Rank by vertex ID in the first round, so a star centred on its lowest ID contracts immediately.
        rank = (
            xxhash64("option", lit(len(contractions)))
            if contractions
            else col("option")
        )
        representatives = candidates.groupBy("vertex").agg(
            min_by("option", rank).alias("label"), row_count()
        )
        contractions.append(settle(representatives, "merges"))
        for endpoint, other_endpoint in ("ab", "ba"):
            label_map = contractions[-1].withColumnRenamed("vertex", endpoint)
            edges = salted_join(edges, label_map, [endpoint], label_map).select(
                other_endpoint, col("label").alias(endpoint)
            )
        edges = settle(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "edges",
        )

    labels = contractions.pop().drop("n_rows")
    for prev_labels in (
        contraction.drop("n_rows") for contraction in reversed(contractions)
    ):
        label_counts = prev_labels.groupBy("label").agg(row_count())
        joined = salted_join(
            prev_labels, labels.toDF("label", "last"), ["label"], label_counts, "left"
        )
        labels = joined.select("vertex", coalesce("last", "label").alias("label"))
    return labels
