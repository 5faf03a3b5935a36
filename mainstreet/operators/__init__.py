"""DataFrame transformations. Multi-pass operators materialize intermediates in scratch storage."""
