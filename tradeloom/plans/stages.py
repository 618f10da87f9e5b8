"""Resumable jobs that checkpoint their progress after each stage."""

import logging
from collections.abc import Callable, Mapping

from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[Transaction], object]]


def run_stages(warehouse: Warehouse, stages: Stages, *key_parts: object) -> None:
    """Run the stages in order, committing each stage's tables atomically with its progress checkpoint.

    `key_parts` are the job's settings and input signatures. If the warehouse's last job had the same stages and
    key parts and did not finish, its completed stages are skipped. Otherwise the run starts from the first stage.
    Each stage's scratch tables are released when it ends.
    """
    job_key = repr((list(stages), *key_parts))
    progress = warehouse.snapshot().notes.get("progress", {})
    should_resume = progress.get("job") == job_key and len(progress["done"]) < len(
        stages
    )
    completed_stages = progress["done"] if should_resume else []
    for name, stage in stages.items():
        if name in completed_stages:
            log.info("stage '%s' is already stored", name)
            continue
        log.info("running stage '%s'", name)
        completed_stages = [*completed_stages, name]
        with scratch_scope(), warehouse.change() as change:
            stage(change)
            change.notes["progress"] = {"job": job_key, "done": completed_stages}
