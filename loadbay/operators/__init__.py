"""DataFrame -> DataFrame operators of a load: mapping, lookups, routing of
rows into ready / pending / superseded, and applying changes to a target."""
