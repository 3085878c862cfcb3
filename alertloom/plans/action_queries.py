"""Case actions as queries and as a job.

The queries show each step of running action definitions against the open
cases of the funnel. ``run_case_actions`` is the job over these cases, and
``run_history_actions`` the one over all cases that ever opened. The jobs
persist rendered requests before any dispatch, send only requests without a
stored reply and write one result per request. What they have done stays in a
folder named after the job and its input tables, so a rerun sends nothing twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from alertloom.operators import actions as X
from alertloom.plans.case_queries import case_history
from alertloom.plans.funnel import Funnel
from alertloom.session import cut_lineage, lasting_path, work_path
from alertloom.sources.tables import rule_rows


class ActionRun:
    """The open cases of the funnel and the compiled action definitions."""

    recurring = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.funnel = Funnel(spark, root)
        self.actions = X.compile_actions(spark, rule_rows(self.funnel.table("action_defs")))

    @cached_property
    def cases(self) -> DataFrame:
        return self.funnel.cases

    def bound(self) -> DataFrame:
        return X.bind_inputs(self.cases, self.actions, self.recurring)

    def requests(self) -> DataFrame:
        return X.render(self.bound(), self.actions)

    def transport(self) -> X.RecordedReplies:
        return X.RecordedReplies(self.funnel.table("action_replies"))


class HistoryActionRun(ActionRun):
    """All cases of the full history, closed ones included; a reply counts for the case open when it was sent."""

    recurring = True

    @cached_property
    def cases(self) -> DataFrame:
        return case_history(self.spark, self.funnel.root)

    def transport(self) -> X.RepliesInLifetime:
        return X.RepliesInLifetime(self.funnel.table("action_replies"), self.cases)


def action_bind_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each action's inputs bound on each open case, or ``bound`` false."""
    return ActionRun(spark, root).bound()


def action_render(spark: SparkSession, root: str) -> DataFrame:
    """The outbound request of each bound (action, case)."""
    return ActionRun(spark, root).requests()


def action_dispatch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each request's reply status and body, or its transport error.

    Requests are written before they are sent, and each response once.
    """
    return send_requests(ActionRun(spark, root), out_dir or lasting_path(spark, "dispatch", root))[1]


def action_results(spark: SparkSession, root: str) -> DataFrame:
    """Success or failure of each (action, case), with inputs and outputs."""
    run = ActionRun(spark, root)
    bound = cut_lineage(run.bound())  # read twice: for the requests and for their results
    replies = X.dispatch(X.render(bound, run.actions), run.transport())
    return X.results(bound, replies, run.actions)


def action_extract_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Outputs of the successful (action, case) pairs."""
    return action_results(spark, root).where("successful").select(*X.PAIR, "outputs")


def send_requests(run: ActionRun, out_dir: str, transport=None) -> tuple[DataFrame, DataFrame]:
    """Bound (action, case) pairs and their replies, sending only requests that have no stored reply yet.

    Rendered requests are written before any is sent. ``out_dir/replies``
    has one reply for each request that was ever sent.
    """
    spark = run.spark
    path = work_path(spark, "requests")
    run.bound().write.parquet(f"{path}/bound")
    bound = spark.read.parquet(f"{path}/bound")
    X.render(bound, run.actions).write.parquet(f"{path}/requests")
    requests = spark.read.parquet(f"{path}/requests")
    named, todo = X.pair(requests), requests
    try:
        todo = requests.join(spark.read.parquet(f"{out_dir}/replies").select(*named), named, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # no replies written yet: every request is new
            raise
    X.dispatch(todo, transport or run.transport()).write.mode("append").parquet(f"{out_dir}/replies")
    # replies to requests of earlier runs stay, but only those of today's requests are returned
    return bound, spark.read.parquet(f"{out_dir}/replies").join(requests.select(*named), named, "left_semi")


def run_actions(run: ActionRun, out_dir: str, transport=None) -> DataFrame:
    """Run every action on every case of ``run`` and write one result for each."""
    bound, replies = send_requests(run, out_dir, transport)
    path = work_path(run.spark, "action-results")
    X.results(bound, replies, run.actions).write.parquet(path)
    return run.spark.read.parquet(path)


RESULT_COLUMNS = ["action_name", "successful", "status_code", "inputs", "outputs", "failure"]


def run_case_actions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The action job over the funnel's open cases with the recorded endpoint."""
    return run_actions(ActionRun(spark, root), out_dir or lasting_path(spark, "actions", root)).select(*X.PAIR, *RESULT_COLUMNS)


def run_history_actions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The action job over every case that ever opened, for example to close tickets with the closing reason."""
    run = HistoryActionRun(spark, root)
    return run_actions(run, out_dir or lasting_path(spark, "history-actions", root)).select(*X.PAIR, "opened_at", *RESULT_COLUMNS)
