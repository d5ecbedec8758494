"""Table readers and the cleaning, parsing and validation jobs on raw inputs."""
