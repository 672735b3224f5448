"""Plans: the survey flow wired from the stages, runs and manifests."""
