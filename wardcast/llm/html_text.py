"""Extract the main text of web pages with a decision tree over shallow block features (Kohlschütter et al., 2010)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from wardcast.llm.html_blocks import extract_text_blocks
from wardcast.llm.workers import prepare_workers
from wardcast.sources.workspace import materialize


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans indicating whether the block is main text."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


@dataclass(frozen=True)
class TextExtractor:
    tree: Split | bool

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_blocks: int = 50_000, max_depth: int = 8
    ) -> "TextExtractor":
        """Train on page ``html`` and expected ``text``. A block is labelled main text if it matches a line of ``text``.

        Samples at most ``max_blocks`` blocks by hash. Nulls are treated as empty strings. If there are no training
        blocks, the extractor keeps all text.
        """
        prepare_workers(labelled_df.sparkSession)
        pages_df = labelled_df.select(
            *(make_valid_utf8(name).alias(name) for name in ("html", "text"))
        )
        blocks_df = pages_df.mapInArrow(
            _label_blocks, "text string, features array<double>, label double"
        )
        sample_df = materialize(
            blocks_df.orderBy(xxhash64("text", "features", "label"))
            .limit(max_blocks)
            .drop("text")
        )
        if sample_df.isEmpty():
            return cls(True)
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, impurity="entropy", minInstancesPerNode=5, seed=0
        )
        model = classifier.fit(
            sample_df.withColumn("features", array_to_vector("features"))
        )
        return cls(_convert_mllib_tree(model._call_java("rootNode")))

    def extract(self, html: Column) -> Column:
        """Extract main text blocks in document order, one per line. Null pages and pages without main text yield "".

        Each page is parsed in full and independently, without a shuffle, so duplicate rows give duplicate results.
        """
        prepare_workers(SparkSession.active())

        @arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.main_text(page.as_py()) for page in pages),
                pa.string(),
                size=len(pages),
            )

        return main_text(make_valid_utf8(html))

    def main_text(self, html: str | None) -> str:
        return "\n".join(
            block.text
            for block in extract_text_blocks(html)
            if self.keeps(block.features)
        )

    def keeps(self, features: Sequence[float]) -> bool:
        node = self.tree
        while isinstance(node, Split):
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        return node


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        expected_lines = set((page["text"] or "").split("\n"))
        examples = [
            {
                "text": text,
                "features": list(map(float, features)),
                "label": float(text in expected_lines),
            }
            for text, features in extract_text_blocks(page["html"])
        ]
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _convert_mllib_tree(node) -> Split | bool:
    """Convert a fitted MLlib tree to Python objects, so that blocks can be classified in the task that parses them."""
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    return Split(
        split.featureIndex(),
        split.threshold(),
        _convert_mllib_tree(node.leftChild()),
        _convert_mllib_tree(node.rightChild()),
    )
