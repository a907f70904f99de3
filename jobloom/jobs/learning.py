"""Train the domain model, evaluate it on held-out postings and publish its predictions."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobloom.functions.placeholders import clean
from jobloom.operators.learning import MAX_EXAMPLES, predict_domains, train_domain_model
from jobloom.sources.scratch import checkpoint
from jobloom.sources.snapshots import Version
from jobloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hold out one in every N labelled postings for the test set.
HOLD_OUT_EVERY = 5


def publish_predicted_domains(
    warehouse: Warehouse, postings: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Version:
    """Train a model on the stored domain labels and publish it with a prediction for every posting.

    Training uses at most ``max_examples`` rows. The model is saved and reloaded before inference. Test set accuracy
    is recorded in the version's ``accuracy`` note.
    """
    label = F.col("stored_domain")
    split = F.col("split")
    split_assignment = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("feed_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    examples = checkpoint(
        postings.withColumn("stored_domain", clean("domain_l1")).select(
            "global_key",
            label,
            split_assignment.alias("split"),
            "title",
            "skills",
            "industry",
            "description",
        )
    )

    draft = warehouse.table("predicted_domains").draft()
    draft.write(
        train_domain_model(
            examples.filter(split == "train"), "stored_domain", max_examples
        ),
        "model",
    )
    predictions = predict_domains(
        examples, warehouse.spark.read.parquet((draft.folder / "model").path)
    )

    metrics = Observation()
    is_correct = (F.col("predicted_domain") == label).cast("int")
    output_df = predictions.select(
        "global_key", label, split, "predicted_domain", "confidence"
    )
    draft.write(
        output_df.observe(
            metrics, F.avg(F.when(split == "test", is_correct)).alias("accuracy")
        )
    )
    log.info("Accuracy on the test rows: %s", metrics.get["accuracy"])
    return draft.commit(**metrics.get)
