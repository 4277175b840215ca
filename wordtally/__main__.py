"""Command line: ``python -m wordtally <in> <out> [stop] [punctuation] [k]``."""

from wordtally.plans.program import main

main()
