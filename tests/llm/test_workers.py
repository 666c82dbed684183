"""Functions that run in Python workers carry their code, as workers may lack this package."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyspark
from pyspark import cloudpickle

from matchboard.llm import toxicity

RUN = """
import pickle, sys
sys.path = [p for p in sys.path if p and "site-packages" in p or "lib" in p] + [sys.argv[2]]
try:
    import matchboard
except ImportError:
    score, texts, model = pickle.load(open(sys.argv[1], "rb"))
    print(score(texts, *model).tolist())
"""


def test_scores_without_this_package(tmp_path):
    import pyarrow as pa

    model = toxicity.Model(np.full(toxicity.BUCKETS, 0.5, np.float32), 0.25)
    texts = pa.array(["some text", "", None])
    path = tmp_path / "function"
    path.write_bytes(cloudpickle.dumps((toxicity.score_texts, texts, tuple(model))))
    spark_path = pyspark.__path__[0].rsplit("/", 1)[0]
    found = subprocess.run([sys.executable, "-I", "-c", RUN, str(path), spark_path], capture_output=True, text=True, timeout=60, cwd=tmp_path)
    assert found.stdout.strip() == str(toxicity.score_texts(texts, *model).tolist()), found.stderr
