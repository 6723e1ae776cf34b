import subprocess
import sys


def test_jobs_run_without_a_configured_checkpoint_folder(data_root):
    """In a process of its own, as the other tests configure a folder."""
    code = (
        "from visitlens.session import build_session\n"
        "from visitlens.plans import analysis\n"
        "spark = build_session(master='local[2]', shuffle_partitions=2)\n"
        f"assert analysis.session_report(spark, {data_root + '/sf0.001'!r}).count() > 0\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300)
