"""Convert fitted MLlib trees to column expressions, so scoring needs no feature vectors and works inside arrays."""

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def tree_to_column(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
    features: Sequence[Column],
) -> Column:
    """Return the tree's prediction as nested CASE expressions over continuous ``features``, given in training order."""

    def node_to_column(node) -> Column:
        if node.numDescendants() == 0:
            return lit(node.prediction())
        split = node.split()
        goes_left = features[split.featureIndex()] <= split.threshold()
        return when(goes_left, node_to_column(node.leftChild())).otherwise(
            node_to_column(node.rightChild())
        )

    # PySpark exposes a tree's nodes only through its JVM object.
    return node_to_column(tree._java_obj.rootNode())
