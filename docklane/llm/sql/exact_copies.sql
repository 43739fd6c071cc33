select doc_id,
       min(doc_id) over equal_texts as keep_id,
       count(*) over equal_texts as group_size,
       doc_id = min(doc_id) over equal_texts as kept,
       text_sha256
from (select doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
      from documents)
window equal_texts as (partition by text_sha256)
