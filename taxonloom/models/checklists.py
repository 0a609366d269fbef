"""Predict a sample's checklist from its other attributes using logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import first_text
from taxonloom.functions.lists import coalesce_empty

_N_FEATURES = 2**14
_EXAMPLE_SCHEMA = "label STRING, tokens ARRAY<STRING>"


def with_label_and_tokens(
    samples: DataFrame, checklists: v.Checklists = v.DEFAULT_CHECKLISTS
) -> DataFrame:
    """Add ``label`` (the checklist, or null if unknown) and ``tokens`` from all other attributes.

    Each attribute yields a token for its name and a ``name=text`` token per value. Digit sequences
    are normalized to 0, so ids, dates and coordinates are represented by their format rather than
    by one rare token each.
    """
    checklist = first_text(v.CHECKLIST)
    label = F.when(checklist.isin(*checklists.host, *checklists.metagenome), checklist)
    tokens = F.expr(
        f"""flatten(transform(
            filter(map_entries(characteristics), item -> item.key <> '{v.CHECKLIST}'),
            item -> array(item.key) || transform(
                coalesce(item.value.text, array()),
                text -> concat_ws('=', item.key, regexp_replace(lower(text), '[0-9]+', '0')))))"""
    )
    return samples.withColumns({"label": label, "tokens": coalesce_empty(tokens)})


def train_checklist_model(
    examples: DataFrame, path: str, checklists: v.Checklists = v.DEFAULT_CHECKLISTS
) -> None:
    """Fit the model on labelled rows from ``with_label_and_tokens`` and save it to a new ``path``.

    Class weights are balanced, so rare checklists are recognised as well as the majority class.
    With no training examples, the model assigns equal probability to all ``checklists``.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        class_counts = dict.fromkeys([*checklists.host, *checklists.metagenome], 1)
        placeholder_rows = [(label, []) for label in class_counts]
        examples = examples.sparkSession.createDataFrame(
            placeholder_rows, _EXAMPLE_SCHEMA
        )
    weight = F.coalesce(
        *(
            F.when(F.col("label") == label, max(class_counts.values()) / n)
            for label, n in class_counts.items()
        )
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_N_FEATURES,
            binary=True,
        ),
        StringIndexerModel.from_labels(
            sorted(class_counts), inputCol="known", outputCol="class"
        ),
        LogisticRegression(
            labelCol="class",
            weightCol="weight",
            regParam=1e-3,
            standardization=False,
            maxIter=30,
        ),
    ]
    training_df = examples.select(
        "tokens", F.col("label").alias("known"), weight.alias("weight")
    )
    Pipeline(stages=stages).fit(training_df).save(path)


def predict_checklists(samples: DataFrame, path: str) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to ``with_label_and_tokens`` rows using a saved model."""
    model = PipelineModel.load(path)
    labels = F.lit(list(model.stages[1].labels))
    return model.transform(samples).select(
        *samples.columns,
        F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
        F.round(F.array_max(vector_to_array("probability")), 4).alias("confidence"),
    )
