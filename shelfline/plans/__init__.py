"""DataFrame-to-DataFrame plans: the sales models, reports, drop-file logic, refresh and build."""
