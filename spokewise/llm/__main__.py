"""Run a text job from the command line: ``python -m spokewise.llm JOB --data FOLDER``."""

from spokewise.cli import main
from spokewise.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
