"""``python -m dimloom <command> ...`` runs the command line of :mod:`dimloom.cli`."""

from dimloom.cli import main

main()
