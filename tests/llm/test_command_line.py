from swapshelf.cli import build_parser
from swapshelf.llm import jobs
from swapshelf.registry import discover_jobs


def test_corpus_jobs_are_registered_as_commands_with_options():
    commands = discover_jobs(jobs)
    args = build_parser(commands).parse_args(
        ["token_checksums", "corpus", "--target", "tokens"]
    )
    assert len(commands) == 13
    assert (args.job, args.target) == (jobs.token_checksums, "tokens")
