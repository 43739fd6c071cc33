select * exclude (message_id, data, object, received_at) from {{parsed_messages}}
