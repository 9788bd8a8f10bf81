from liftwatch.cli import main
from liftwatch.llm import queries

if __name__ == "__main__":
    main(
        modules=[queries],
        purpose="Jobs that prepare a corpus for training language models.",
    )
