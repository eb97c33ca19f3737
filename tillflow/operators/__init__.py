"""DataFrame operators: records and versions, contracts, conformed shapes, the incremental loader,
numbering, nested documents, sketches, synthetic sales and demand fits."""
