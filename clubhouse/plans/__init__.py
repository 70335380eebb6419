"""Query plans: reports, maintenance jobs and the generator, each a DataFrame program."""
