"""DataFrame operators: preparation, payloads, profile, features, LOF, response, evaluation."""
