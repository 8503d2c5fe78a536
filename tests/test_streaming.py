import os
import tempfile

import pyarrow.parquet as pq

from cohortlens.plans import unified
from cohortlens.streaming import surveys
from oracle import assert_same_rows, run_sql


def _split_into_files(src_dir: str, dst: str, parts: int) -> dict[str, list[str]]:
    """Copy each raw survey table into ``parts`` files, returned in arrival order."""
    files = {}
    for name in surveys.SURVEYS:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        os.makedirs(os.path.join(dst, "staging", name), exist_ok=True)
        step = -(-table.num_rows // parts)
        paths = []
        for i in range(parts):
            p = os.path.join(dst, "staging", name, f"part-{i}.parquet")
            pq.write_table(table.slice(i * step, step), p)
            paths.append(p)
        files[name] = paths
    return files


def _deliver(files, dst, upto):
    for name, paths in files.items():
        os.makedirs(os.path.join(dst, "in", name), exist_ok=True)
        for p in paths[:upto]:
            target = os.path.join(dst, "in", name, os.path.basename(p))
            if not os.path.exists(target):
                with open(p, "rb") as f, open(target, "wb") as g:
                    g.write(f.read())
    return {name: os.path.join(dst, "in", name) for name in files}


def test_stream_resumes_without_loss_or_duplicates(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = _split_into_files(odd_dir, work, 3)
    sources = _deliver(files, work, 1)
    out, ckpt = f"{work}/table", f"{work}/ckpt"
    kout, kckpt = f"{work}/kpis", f"{work}/kckpt"
    surveys.run_unified_stream(spark, sources, out, ckpt)
    surveys.run_kpi_stream(spark, sources, kout, kckpt)
    first = unified.read_unified(spark, out).count()
    assert 0 < first
    # Restart twice after the rest of the files arrive; nothing may be doubled.
    sources = _deliver(files, work, 3)
    surveys.run_unified_stream(spark, sources, out, ckpt)
    surveys.run_unified_stream(spark, sources, out, ckpt)
    surveys.run_kpi_stream(spark, sources, kout, kckpt)
    surveys.run_kpi_stream(spark, sources, kout, kckpt)
    assert_same_rows(unified.read_unified(spark, out), run_sql(odd_dir, unified.UNIFIED_TABLE_SQL))
    kpis = surveys.current_kpis(spark, kout)
    assert_same_rows(kpis, run_sql(odd_dir, surveys.STREAM_YEARLY_KPIS_SQL), atol=1e-6, keys=["year", "country"])


def test_stream_queries_on_a_data_folder(spark, small_dir):
    assert_same_rows(surveys.stream_unified_table(spark, small_dir), run_sql(small_dir, unified.UNIFIED_TABLE_SQL))


def test_build_unified_table_writes_table_and_summary(spark, small_dir):
    from cohortlens.sources.storage import latest

    out = tempfile.mkdtemp(prefix="unified-test-")
    written = unified.build_unified_table(spark, small_dir, out)
    assert_same_rows(written, run_sql(small_dir, unified.UNIFIED_TABLE_SQL))
    first = latest(spark, out)
    assert spark.read.parquet(f"{first}/summary_stats").count() == 8
    # A second build publishes a new version and leaves the first one in place.
    unified.build_unified_table(spark, small_dir, out)
    second = latest(spark, out)
    assert second != first and os.path.isdir(first)
