"""Run a corpus query from the command line: `python -m gridloom.llm QUERY DATA_DIR [--save PATH]`."""

from gridloom import cli
from gridloom.llm import queries

cli.main(
    offered={
        name: query
        for name, query in cli.get_module_jobs(queries).items()
        if query is not queries.read_table
    }
)
