"""Shuffle metrics for executed query plans."""


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total shuffle records written. AQE must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack.extend(children.apply(index) for index in range(children.size()))
    return total
