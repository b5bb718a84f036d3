"""DataFrame transformations that neither read job inputs nor write job outputs."""
