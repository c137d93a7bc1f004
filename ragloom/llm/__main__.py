"""``python -m ragloom.llm``: list the training-data operators, or run one on a directory of Parquet tables."""

from ragloom.cli import run_query_cli
from ragloom.llm import queries

if __name__ == "__main__":
    run_query_cli(queries)
