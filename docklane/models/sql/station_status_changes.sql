select * exclude (place) from {{ordered_changes}}
