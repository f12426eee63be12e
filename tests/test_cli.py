"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from tapline.__main__ import JOBS, main
from tests.conftest import tables_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(JOBS) and "gold_counts" in printed


def test_writes_a_result(spark, scratch):
    assert main(["quality_report", tables_dir("sf0.001"), "--out", f"{scratch}/report"]) == 0
    rules = {r.rule for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert rules == {"dataset_nao_vazio", "campos_obrigatorios", "ids_sem_nulos",
                     "tipos_cervejaria_validos", "consistencia_pais_estado"}
