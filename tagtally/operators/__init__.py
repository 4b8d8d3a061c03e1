"""DataFrame-to-DataFrame operators; each works on tables and, where its
semantics allow, on streams."""
