"""A classifier trained on analyst verdicts to prioritise cases for triage."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, log1p, when

from auditsift.functions import fields, filters
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.bucket_weakening import BucketWeakening
from auditsift.hunts.logging_tamper import LoggingTamper
from auditsift.hunts.privilege_escalation import PrivilegeEscalation, is_admin_policy
from auditsift.learning.habits import RECENT_DAYS, compute_case_statistics
from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events, load_table
from auditsift.triage.cases import CASE_KEYS, get_labelled_cases
from auditsift.workspace import checkpoint, checkpoint_with_metrics, scratch_folder


def _counter_conditions() -> dict[str, Column]:
    is_grant = PrivilegeEscalation().is_grant()
    return {
        "failures": ~filters.successful(),
        "failed_logins": filters.console_login() & filters.login_failed(),
        "refused_roles": filters.role_assumption() & filters.denied(),
        "identity_reads": filters.of_service("iam") & filters.read_only(),
        "creations": AccountCreation().keeps(),
        "new_keys": filters.calls_to("iam", "CreateAccessKey"),
        "deletions": filters.calls_to("iam", "DeleteUser", "DeleteAccessKey"),
        "grants": is_grant,
        "sweeping_grants": when(is_grant, is_admin_policy(fields.policy_arn())),
        "trail_changes": LoggingTamper().keeps(),
        "bucket_changes": BucketWeakening().keeps(),
    }


def build_case_features(events: DataFrame, first_recent_dt: str) -> DataFrame:
    """Build a ``features`` vector per case from its log-scaled activity counts and surprisal scores."""
    case_stats = compute_case_statistics(events, first_recent_dt, _counter_conditions())
    feature_exprs = [
        col(name) if name.endswith("_surprise") else log1p(name)
        for name in case_stats.columns
        if name not in CASE_KEYS
    ]
    return case_stats.select(
        *CASE_KEYS, array_to_vector(array(*feature_exprs)).alias("features")
    )


def fit_model(features: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Fit a logistic regression to the labelled cases in ``features`` and save it to ``path``, which must not exist.

    Fall back to a constant model unless the training data contains both malicious and benign cases.
    """
    labelled = features.join(get_labelled_cases(verdicts), list(CASE_KEYS))
    training_data, metrics = checkpoint_with_metrics(
        labelled.select(
            "features", col("malicious").cast("double").alias("label")
        ).hint("rebalance"),
        labels=collect_set("label"),
    )
    if len(metrics["labels"]) == 2:
        stage = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    else:
        stage = SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")
    Pipeline(stages=[stage]).fit(training_data).save(path)


def score_cases(features: DataFrame, path: str) -> DataFrame:
    """Predict each case's probability of being malicious using the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(features)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn("score", vector_to_array("probability")[1])
    return predictions.select(*CASE_KEYS, "score")


def classify_recent(
    events: DataFrame, verdicts: DataFrame, first_recent_dt: str, model_path: str
) -> DataFrame:
    """Train on cases before ``first_recent_dt`` and score the rest. Verdicts for the scored cases are never used."""
    features = checkpoint(build_case_features(events, first_recent_dt))
    fit_model(features.filter(col("dt") < first_recent_dt), verdicts, model_path)
    return score_cases(features.filter(col("dt") >= first_recent_dt), model_path)


def triage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cases from the last ten days with a model trained on earlier verdicts."""
    events = load_events(spark, data_dir)
    return classify_recent(
        events,
        load_table(spark, data_dir, "analyst_verdicts"),
        DaySpan.of(events).start_of_last(RECENT_DAYS),
        scratch_folder(spark, "triage-model"),
    )
