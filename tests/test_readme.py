import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_operator_example_reaches_perfect_auc_on_separable_data(spark):
    orders_df = spark.range(400).selectExpr(
        "id AS row",
        "IF(id % 50 = 0, double('NaN'), id) AS price",
        "element_at(array('ashton', ' Ashton', 'BIRK'), int(id % 3) + 1) AS town",
        "id % 3 = 2 AS returned",
    )
    _, example = re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    )
    namespace = {"orders": orders_df}
    exec(example, namespace)
    assert [row.roc_auc for row in namespace["comparison"].metrics.collect()] == [1, 1]
