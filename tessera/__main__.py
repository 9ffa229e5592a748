"""Command line: run a job of the library on a Spark session.

    python -m tessera query MODULE.FUNCTION DATA_DIR OUTPUT_DIR
        Run a named job over the Parquet tables of DATA_DIR (for example
        ``forum.hits_by_region`` or ``streaming.jobs.running_revenue``) and write its result
        as Parquet to OUTPUT_DIR.

    python -m tessera run MODULE.FUNCTION INPUT OUTPUT [MORE_OUTPUTS...]
        Run an entry point (the ``run_*`` functions of ``tessera.plans``) that reads INPUT
        and writes its own output format, e.g.
        ``python -m tessera run forum.run_clean_access_log logs/ cleaned/``.  Stream starters
        work the same way and run until the stream ends, e.g.
        ``python -m tessera run streaming.jobs.start_running_revenue tables/ out/ checkpoint/``.

The master URL and other settings come from ``spark-submit`` or the environment; when
``spark.checkpoint.dir`` is not set, a local folder is used (fine on one machine only).
"""

from __future__ import annotations

import importlib
import sys

from tessera.session import build_session, ensure_checkpoint_dir


def _resolve(path: str):
    module, _, name = path.rpartition(".")
    base = "tessera." + module if not module.startswith("tessera") else module
    if not module.startswith(("streaming", "tessera")):
        base = "tessera.plans." + module
    return getattr(importlib.import_module(base), name)


def main(argv: list[str]) -> int:
    """Parse the command line and run one job on a new session."""
    if len(argv) < 4 or argv[0] not in ("query", "run"):
        print(__doc__)
        return 2
    mode, target, *paths = argv
    spark = build_session()
    ensure_checkpoint_dir(spark)
    fn = _resolve(target)
    if mode == "query":
        fn(spark, paths[0]).write.mode("overwrite").parquet(paths[1])
    else:
        result = fn(spark, *paths)
        if hasattr(result, "awaitTermination"):
            result.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
