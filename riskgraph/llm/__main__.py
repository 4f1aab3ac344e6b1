"""Run one corpus job from the command line."""

from riskgraph.cli import discover_jobs, main
from riskgraph.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
