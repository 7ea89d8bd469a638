"""Client segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import comma_separated
from fareloom.scratch import checkpointed

_FEATURES = (
    "ln(1 + rides_cnt)",
    "cancelled_cnt / rides_cnt",
    "ln(1 + greatest(spent_amt, 0))",
    "ln(1 + greatest(debt_amt, 0))",
)


def segment_clients(
    report: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the client report by activity, cancellations, spend and debt using k-means.

    Features are standardised so that all four have equal weight. Segments are numbered from 1 in
    ascending order of activity.
    """
    clients = checkpointed(report)
    moments = clients.selectExpr(
        *(
            f"IF(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), NULL)"
            for x in _FEATURES
        )
    ).first()
    # Drop zero-variance features, which cannot distinguish clients.
    scaled = [f"({x} - {m[0]}D) / {m[1]}D" for x, m in zip(_FEATURES, moments) if m]
    if not scaled:
        return clients.selectExpr("phone_num", "rides_cnt", "1L AS segment")

    points = clients.withColumn(
        "features", array_to_vector(F.expr(f"array({comma_separated(scaled)})"))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50).fit(points)
    centroids = model.clusterCenters()
    by_activity = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = (
        f"array_position(array({comma_separated(map(str, by_activity))}), prediction)"
    )
    return model.transform(points).selectExpr(
        "phone_num", "rides_cnt", f"{segment} AS segment"
    )
