SELECT condition_name AS disease FROM condition_catalog WHERE in_scope
