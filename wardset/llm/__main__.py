"""CLI entry point for the corpus jobs: ``python -m wardset.llm JOB --source FOLDER``."""

import json
from functools import partial

from wardset import cli
from wardset.llm import jobs

main = partial(
    cli.main,
    jobs=cli.discover_jobs(jobs),
    vocabulary={"help": "a tiktoken rank file"},
    domain={"help": "the column whose values are the domains to mix"},
    weights={
        "type": json.loads,
        "help": "a JSON object with the weight of each domain",
    },
    fit_bands={
        "action": "store_true",
        "help": "derive the compression limits from the corpus",
    },
    max_bytes={"type": int, "help": "the most bytes of text in a shard"},
)

if __name__ == "__main__":
    main()
