"""DataFrame-to-DataFrame operators: profiles, snapshots, drift, checks, rules."""
