"""CLI entry point that exposes the corpus queries and the archive converter as subcommands."""

from borrowdesk import cli
from borrowdesk.llm import queries
from borrowdesk.llm.archives import convert_archives

if __name__ == "__main__":
    commands = cli.collect_queries(queries) | {"convert_archives": convert_archives}
    cli.main(
        queries=commands, description="Preparing a text corpus for training, on Spark."
    )
