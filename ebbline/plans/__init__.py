"""Jobs that read inputs, apply the operators and publish the results to an output folder."""
