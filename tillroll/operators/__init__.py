"""DataFrame-to-DataFrame operators: cleaning, data quality, reports and
customer segments. They compose with ``DataFrame.transform`` into one lazy
plan that Catalyst optimises as a whole."""
