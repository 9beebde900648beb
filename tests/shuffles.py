"""Measure shuffle volume from the metrics of a query's executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    records_by_exchange = {}
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            records_by_exchange[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    return sum(records_by_exchange.values())
