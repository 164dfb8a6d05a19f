"""Jobs composed from the operators: the model graph, reports, analyses and the nightly build."""
