"""DataFrame operators: joins, trailing windows, features, checks, profiles,
reports, history and sketches."""
