"""Multi-stage jobs built from the operators: profile, clustering, reports, sweeps."""
